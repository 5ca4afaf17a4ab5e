-- uses: sales_master
SELECT c.customer_id, c.customer_segment, count(order_id) AS total_orders,
       count(DISTINCT product_id) AS distinct_products,
       coalesce(sum(net_amount), 0)::DECIMAL(28, 2) AS total_revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       (SELECT category FROM sales_master own
        WHERE own.customer_id = c.customer_id AND category IS NOT NULL
        GROUP BY 1 ORDER BY sum(net_amount) DESC, 1 LIMIT 1) AS top_category
FROM clean_customers c LEFT JOIN sales_master m ON m.customer_id = c.customer_id
GROUP BY 1, 2
