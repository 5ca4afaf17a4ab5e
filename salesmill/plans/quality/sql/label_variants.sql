WITH spellings AS (
    SELECT 'shop_orders' AS table_name, column_name, spelling
    FROM shop_orders UNPIVOT (spelling FOR column_name IN (status, shipping_state))
    UNION ALL
    SELECT 'retail_sales', column_name, spelling
    FROM retail_sales
    UNPIVOT (spelling FOR column_name IN (status, category, region, sales_rep, customer_segment))
), counted AS (
    SELECT *, upper(trim(spelling, ' ' || chr(9) || chr(160))) AS label, count(*) AS row_count
    FROM spellings
    GROUP BY ALL
)
SELECT *,
       first(spelling) OVER (
           PARTITION BY table_name, column_name, label ORDER BY row_count DESC, spelling
       ) AS usual_spelling
FROM counted
QUALIFY count(*) OVER (PARTITION BY table_name, column_name, label) > 1
