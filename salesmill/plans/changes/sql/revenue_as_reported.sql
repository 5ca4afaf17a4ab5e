-- uses: sale_history
WITH moments AS (
    SELECT DISTINCT date_trunc('month', committed_at)::DATE AS reported_month,
           reported_month + INTERVAL 1 MONTH AS ends_at
    FROM (SELECT committed_at FROM source_changes UNION ALL SELECT NULL)
), figures AS (
    SELECT upper(trim(region, ' ')) AS region, year(sale_date)::INT AS sale_year,
           month(sale_date)::INT AS sale_month, reported_month,
           count(*) FILTER (is_valid) AS total_orders,
           sum(if(is_valid, net_amount, 0))::DECIMAL(28, 2) AS total_revenue
    FROM (
        SELECT *, (valid_from IS NULL OR valid_from < ends_at)
                  AND (valid_to < ends_at) IS NOT TRUE AS is_valid
        FROM sale_history, moments
        WHERE status = 'Completed' AND sale_date IS NOT NULL AND region IS NOT NULL
          AND net_amount IS NOT NULL
    )
    GROUP BY 1, 2, 3, 4
)
SELECT region, sale_year, sale_month, reported_month,
       total_orders - lag(total_orders, 1, 0) OVER reports AS orders_change,
       (total_revenue - lag(total_revenue, 1, 0) OVER reports)::DECIMAL(28, 2) AS revenue_change,
       total_orders, total_revenue
FROM figures
WINDOW reports AS (PARTITION BY region, sale_year, sale_month ORDER BY reported_month NULLS FIRST)
QUALIFY orders_change <> 0 OR revenue_change <> 0
