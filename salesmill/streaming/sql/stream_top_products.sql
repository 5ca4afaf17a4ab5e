-- uses: top_products
SELECT (row_number() OVER (ORDER BY total_revenue DESC, product_name, category NULLS FIRST))::INT
           AS position,
       *
FROM top_products
