-- uses: clean_orders, clean_customers, clean_products
SELECT o.product_id, o.customer_id, o.* EXCLUDE (product_id, customer_id),
       c.* EXCLUDE (customer_id), p.* EXCLUDE (product_id)
FROM clean_orders o
LEFT JOIN clean_customers c ON c.customer_id = o.customer_id
LEFT JOIN clean_products p ON p.product_id = o.product_id
