SELECT *
FROM shop_products
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY product_name, category, brand, status, list_price
) = 1
