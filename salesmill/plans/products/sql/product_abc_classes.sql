-- uses: product_ranking
SELECT category, product_name, total_revenue, so_far::DOUBLE / whole AS cumulative_share,
       CASE WHEN (so_far - total_revenue) * 100 < whole * 80 THEN 'A'
            WHEN (so_far - total_revenue) * 100 < whole * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT *, sum(total_revenue) OVER (PARTITION BY category) AS whole,
           sum(total_revenue) OVER (PARTITION BY category ORDER BY total_revenue DESC, product_name)
               AS so_far
    FROM product_ranking
    WHERE total_revenue > 0
)
