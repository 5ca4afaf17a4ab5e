SELECT *
FROM reporting_sales
QUALIFY row_number() OVER (
    PARTITION BY sale_id
    ORDER BY updated_at DESC NULLS LAST, sale_date, region, product_name, net_amount, status
) = 1
