-- uses: sales_master
SELECT customer_segment, count(DISTINCT customer_id) AS total_customers, count(*) AS total_orders,
       sum(net_amount)::DECIMAL(28, 2) AS total_revenue,
       (sign(total_revenue) * ((abs(total_revenue) * 200 + total_orders)::HUGEINT
           // nullif(2 * total_orders, 0)) * 0.01)::DECIMAL(18, 2) AS avg_order_value,
       (dense_rank() OVER (ORDER BY total_revenue DESC))::INT AS revenue_rank
FROM sales_master
WHERE customer_segment <> 'Unknown'
GROUP BY 1
ORDER BY total_revenue DESC, 1
