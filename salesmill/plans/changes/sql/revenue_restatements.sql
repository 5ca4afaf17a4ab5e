-- uses: merge_source_changes
SELECT upper(trim(region, ' ')) AS region, year(sale_date)::INT AS sale_year,
       month(sale_date)::INT AS sale_month,
       count(*) FILTER (NOT is_after) AS orders_before, count(*) FILTER (is_after) AS orders_after,
       sum(if(is_after, 0, net_amount))::DECIMAL(28, 2) AS revenue_before,
       sum(if(is_after, net_amount, 0))::DECIMAL(28, 2) AS revenue_after,
       (revenue_after - revenue_before)::DECIMAL(28, 2) AS revenue_change
FROM (
    SELECT *, false AS is_after FROM source_sales
    UNION ALL
    SELECT *, true FROM merge_source_changes
) s
WHERE status = 'Completed' AND sale_date IS NOT NULL AND s.region IS NOT NULL
  AND net_amount IS NOT NULL
GROUP BY 1, 2, 3
HAVING orders_before <> orders_after OR revenue_before <> revenue_after
