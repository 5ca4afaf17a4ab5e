-- uses: clean_sales
SELECT sales_rep, sum(net_amount)::DECIMAL(28, 2) AS total_revenue, count(*) AS total_orders,
       avg(discount_pct) AS avg_discount
FROM clean_sales
GROUP BY 1
ORDER BY 2 DESC, 1 NULLS FIRST
