-- uses: pending_sales
SELECT table_name, old_mark, coalesce(max(updated_at), old_mark) AS new_mark,
       count(sale_id) AS slice_rows, count(*) FILTER (is_new) AS appended_rows
FROM (
    SELECT table_name, max(last_loaded_at) AS old_mark
    FROM (FROM load_marks UNION ALL SELECT 'SalesData', NULL)
    GROUP BY 1
)
LEFT JOIN (SELECT *, 'SalesData' AS table_name FROM pending_sales) USING (table_name)
GROUP BY 1, 2
