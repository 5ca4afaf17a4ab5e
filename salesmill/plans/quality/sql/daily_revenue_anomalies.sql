-- uses: clean_sales
WITH calendar AS (
    SELECT region,
           unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE
               AS sale_date
    FROM clean_sales
    GROUP BY 1
), days AS (
    SELECT region, sale_date, coalesce(sum(net_amount), 0)::DECIMAL(28, 2) AS day_revenue
    FROM calendar LEFT JOIN clean_sales USING (region, sale_date)
    GROUP BY 1, 2
)
SELECT d.region, d.sale_date, d.day_revenue, avg(b.day_revenue::DOUBLE) AS baseline_mean,
       stddev_samp(b.day_revenue::DOUBLE) AS baseline_deviation,
       (d.day_revenue - baseline_mean) / nullif(baseline_deviation, 0) AS z_score
FROM days d JOIN days b ON b.region = d.region AND d.sale_date - b.sale_date BETWEEN 1 AND 28
GROUP BY 1, 2, 3
HAVING count(*) = 28 AND count(DISTINCT b.day_revenue) > 1 AND abs(z_score) > 3
