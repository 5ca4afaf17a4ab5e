-- uses: clean_orders
WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month
    FROM clean_orders
    GROUP BY 1
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       sum(net_amount)::DECIMAL(28, 2) AS total_revenue,
       (sum(total_revenue) OVER (PARTITION BY cohort_month ORDER BY months_since))::DECIMAL(28, 2)
           AS cumulative_revenue
FROM clean_orders JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY 1, 2, 3
