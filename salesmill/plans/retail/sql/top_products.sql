-- uses: clean_sales
SELECT product_name, category, sum(net_amount)::DECIMAL(28, 2) AS total_revenue,
       count(*) AS total_orders
FROM clean_sales
GROUP BY 1, 2
ORDER BY 3 DESC, 1, 2 NULLS FIRST
LIMIT 10
