-- uses: clean_sales
WITH ranked AS (
    SELECT region, date_trunc('month', sale_date)::DATE AS month_start, sales_rep,
           count(*) AS total_orders, sum(net_amount)::DECIMAL(28, 2) AS total_revenue,
           avg(discount_pct) AS avg_discount,
           (dense_rank() OVER (PARTITION BY region, month_start ORDER BY total_revenue DESC))::INT
               AS revenue_rank
    FROM clean_sales
    WHERE sales_rep IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT this.*, earlier.revenue_rank AS previous_rank
FROM ranked this
LEFT JOIN ranked earlier
  ON earlier.region = this.region AND earlier.sales_rep = this.sales_rep
 AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
