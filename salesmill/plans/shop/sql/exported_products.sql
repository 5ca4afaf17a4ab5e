-- The table as it reads back from CSV, where empty text is null.
SELECT * REPLACE (
    nullif(product_name, '') AS product_name,
    nullif(category, '') AS category,
    nullif(brand, '') AS brand,
    nullif(status, '') AS status
)
FROM shop_products
