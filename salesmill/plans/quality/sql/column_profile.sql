-- A cell is a value and its type. One weightless row gives an empty table its columns too.
WITH cells AS (
    SELECT 'shop_orders' AS table_name, *
    FROM (
        SELECT 1 AS weight, [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] FROM shop_orders
        UNION ALL
        SELECT 0, [NULL, typeof(first(COLUMNS(*)))] FROM shop_orders
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE weight)))
    UNION ALL
    SELECT 'shop_customers', *
    FROM (
        SELECT 1 AS weight, [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] FROM shop_customers
        UNION ALL
        SELECT 0, [NULL, typeof(first(COLUMNS(*)))] FROM shop_customers
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE weight)))
    UNION ALL
    SELECT 'shop_products', *
    FROM (
        SELECT 1 AS weight, [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] FROM shop_products
        UNION ALL
        SELECT 0, [NULL, typeof(first(COLUMNS(*)))] FROM shop_products
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE weight)))
    UNION ALL
    SELECT 'retail_sales', *
    FROM (
        SELECT 1 AS weight, [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] FROM retail_sales
        UNION ALL
        SELECT 0, [NULL, typeof(first(COLUMNS(*)))] FROM retail_sales
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE weight)))
)
SELECT table_name, column_name, sum(weight)::BIGINT AS row_count,
       row_count - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
       if(is_text, count(*) FILTER (value LIKE ' %' OR value LIKE '% '), NULL) AS padded_count,
       if(is_text, max(length(value)), NULL)::INT AS max_length
FROM (SELECT *, cell[1] AS value, cell[2] = 'VARCHAR' AS is_text FROM cells)
GROUP BY table_name, column_name, is_text
