-- uses: clean_orders, clean_customers, clean_products
SELECT dimension, key_id, if(is_listed, 'removed', 'absent') AS reason, count(*) AS total_orders,
       sum(net_amount)::DECIMAL(28, 2) AS total_revenue
FROM (
    SELECT 'customer' AS dimension, customer_id AS key_id, net_amount,
           customer_id IN (SELECT customer_id FROM shop_customers) AS is_listed
    FROM clean_orders ANTI JOIN clean_customers USING (customer_id)
    UNION ALL
    SELECT 'product', product_id, net_amount, product_id IN (SELECT product_id FROM shop_products)
    FROM clean_orders ANTI JOIN clean_products USING (product_id)
)
GROUP BY 1, 2, 3
