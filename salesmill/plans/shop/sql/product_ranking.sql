-- uses: sales_master
SELECT product_name, category, count(DISTINCT customer_id) AS total_customers,
       count(*) AS total_orders, sum(net_amount)::DECIMAL(28, 2) AS total_revenue,
       (sign(total_revenue) * ((abs(total_revenue) * 200 + total_orders)::HUGEINT
           // nullif(2 * total_orders, 0)) * 0.01)::DECIMAL(18, 2) AS avg_order_value,
       (dense_rank() OVER (PARTITION BY category ORDER BY total_revenue DESC))::INT
           AS category_revenue_rank
FROM sales_master
WHERE product_name <> 'Unknown'
GROUP BY 1, 2
ORDER BY total_revenue DESC, 1, 2
