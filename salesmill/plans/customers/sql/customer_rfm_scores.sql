-- uses: clean_orders
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INT
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_revenue) - 1) // count(*) OVER ())::INT
           AS monetary_score
FROM (
    SELECT customer_id,
           ((SELECT max(order_date) FROM clean_orders) - max(order_date))::INT AS recency_days,
           count(*) AS total_orders, sum(net_amount)::DECIMAL(28, 2) AS total_revenue
    FROM clean_orders
    GROUP BY 1
)
