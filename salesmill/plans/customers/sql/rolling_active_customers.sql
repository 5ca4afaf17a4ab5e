-- uses: clean_orders
WITH visits AS (
    SELECT DISTINCT customer_id, order_date,
           min(order_date) OVER (PARTITION BY customer_id) AS first_date
    FROM clean_orders
)
SELECT d.order_date,
       count(DISTINCT customer_id) FILTER (first_date = d.order_date) AS new_customers,
       count(DISTINCT customer_id) FILTER (v.order_date = d.order_date) AS active_1_day,
       count(DISTINCT customer_id) FILTER (v.order_date >= d.order_date - 29) AS active_30_days,
       count(DISTINCT customer_id) AS active_90_days
FROM (SELECT DISTINCT order_date FROM visits) d
JOIN visits v ON v.order_date BETWEEN d.order_date - 89 AND d.order_date
GROUP BY 1
