-- uses: clean_sales
SELECT region, sale_year, sale_month, count(*) AS total_orders,
       sum(net_amount)::DECIMAL(28, 2) AS total_revenue
FROM clean_sales
GROUP BY 1, 2, 3
ORDER BY 2 NULLS FIRST, 3 NULLS FIRST, 1
