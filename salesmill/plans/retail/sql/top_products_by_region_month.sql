-- uses: clean_sales
SELECT region, sale_year, sale_month,
       (row_number() OVER (
           PARTITION BY region, sale_year, sale_month
           ORDER BY sum(net_amount) DESC, product_name, category NULLS FIRST
       ))::INT AS position,
       product_name, category, count(*) AS total_orders,
       sum(net_amount)::DECIMAL(28, 2) AS total_revenue,
       total_revenue::DOUBLE
           / nullif(sum(total_revenue) OVER (PARTITION BY region, sale_year, sale_month), 0)
           AS revenue_share
FROM clean_sales
GROUP BY region, sale_year, sale_month, product_name, category
QUALIFY position <= 10
