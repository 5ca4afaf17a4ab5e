-- uses: clean_sales
SELECT region, sale_year, sale_month, year(sale_date)::INT AS date_year,
       month(sale_date)::INT AS date_month, count(*) AS total_orders,
       sum(net_amount)::DECIMAL(28, 2) AS total_revenue
FROM clean_sales
WHERE sale_year IS DISTINCT FROM date_year OR sale_month IS DISTINCT FROM date_month
GROUP BY ALL
