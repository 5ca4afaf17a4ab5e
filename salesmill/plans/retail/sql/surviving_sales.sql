SELECT *
FROM retail_sales
WHERE sale_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sale_id
    ORDER BY sale_date, sale_year, sale_month, product_name, category, region, sales_rep,
             customer_segment, net_amount, discount_pct, status, quantity
) = 1
