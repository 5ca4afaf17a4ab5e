-- uses: sales_master
SELECT customer_id, customer_segment, sum(net_amount)::DECIMAL(28, 2) AS total_revenue,
       dense_rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank,
       dense_rank() OVER (PARTITION BY customer_segment ORDER BY total_revenue DESC)
           AS segment_rank,
       (sum(total_revenue) OVER (ORDER BY total_revenue DESC))::DECIMAL(28, 2) AS cumulative_revenue
FROM sales_master
GROUP BY 1, 2
