-- uses: surviving_orders, surviving_customers, surviving_products, surviving_sales
WITH raw_keys (table_name, id) AS (
    SELECT 'shop_orders', order_id FROM shop_orders
    UNION ALL SELECT 'shop_customers', customer_id FROM shop_customers
    UNION ALL SELECT 'shop_products', product_id FROM shop_products
    UNION ALL SELECT 'retail_sales', sale_id FROM retail_sales
), survivors (table_name, incomplete, status_passes, age_passes) AS (
    SELECT 'shop_orders',
           customer_id IS NULL OR product_id IS NULL OR order_date IS NULL OR net_amount IS NULL,
           upper(status) <> 'CANCELLED', true
    FROM surviving_orders
    UNION ALL
    SELECT 'shop_customers', first_name IS NULL OR last_name IS NULL,
           upper(trim(is_active, ' ')) <> 'NO', age BETWEEN 18 AND 80
    FROM surviving_customers
    UNION ALL
    SELECT 'shop_products', product_name IS NULL OR category IS NULL,
           upper(trim(status, ' ')) <> 'INACTIVE', true
    FROM surviving_products
    UNION ALL
    SELECT 'retail_sales',
           sale_date IS NULL OR product_name IS NULL OR region IS NULL OR net_amount IS NULL,
           status = 'Completed', true
    FROM surviving_sales
)
SELECT table_name, outcome, count(*) AS row_count
FROM (
    SELECT table_name, if(id IS NULL, 'null_key', 'repeat') AS outcome
    FROM raw_keys
    QUALIFY id IS NULL OR row_number() OVER (PARTITION BY table_name, id) > 1
    UNION ALL
    SELECT table_name,
           CASE WHEN incomplete THEN 'missing_value' WHEN status_passes IS NOT TRUE THEN 'status'
                WHEN age_passes IS NOT TRUE THEN 'age' ELSE 'kept' END
    FROM survivors
)
GROUP BY 1, 2
