-- uses: incremental_upsert
SELECT upper(trim(region, ' ')) AS region, year(sale_date)::INT AS sale_year,
       month(sale_date)::INT AS sale_month, count(*) AS total_orders,
       sum(net_amount)::DECIMAL(28, 2) AS total_revenue
FROM incremental_upsert s
WHERE status = 'Completed' AND sale_date IS NOT NULL AND s.region IS NOT NULL
  AND net_amount IS NOT NULL
GROUP BY 1, 2, 3
