-- uses: state_running_revenue
WITH months AS (
    SELECT shipping_state, make_date(order_year, order_month, 1) AS month_start, total_revenue
    FROM state_running_revenue
), calendar AS (
    SELECT shipping_state,
           unnest(generate_series(
               min(month_start), (SELECT max(month_start) FROM months), INTERVAL 1 MONTH
           ))::DATE AS month_start
    FROM months
    GROUP BY 1
), filled AS (
    SELECT shipping_state, month_start, coalesce(total_revenue, 0) AS total_revenue
    FROM calendar LEFT JOIN months USING (shipping_state, month_start)
)
SELECT *,
       lag(total_revenue, 1) OVER by_month AS previous_month_revenue,
       lag(total_revenue, 12) OVER by_month AS previous_year_revenue,
       (total_revenue - previous_month_revenue)::DOUBLE
           / nullif(abs(previous_month_revenue), 0) AS month_growth,
       (total_revenue - previous_year_revenue)::DOUBLE
           / nullif(abs(previous_year_revenue), 0) AS year_growth,
       (sum(total_revenue) OVER (
           PARTITION BY shipping_state, year(month_start) ORDER BY month_start
       ))::DECIMAL(28, 2) AS year_to_date_revenue
FROM filled
WINDOW by_month AS (PARTITION BY shipping_state ORDER BY month_start)
