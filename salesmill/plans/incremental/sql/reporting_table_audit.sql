-- uses: sales_mark
SELECT updated_at::DATE AS stamp_date, count(*) AS row_count,
       count(*) FILTER (is_copy) AS exact_copies,
       coalesce(sum(net_amount) FILTER (is_copy), 0)::DECIMAL(28, 2) AS copied_amount,
       count(DISTINCT (sale_id, updated_at)) FILTER (variant > 1) AS conflicting_versions,
       count(*) FILTER (updated_at > coalesce((FROM sales_mark), '-infinity')) AS rows_past_mark
FROM (
    SELECT *, row_number() OVER (PARTITION BY whole_row) > 1 AS is_copy,
           dense_rank() OVER (PARTITION BY sale_id, updated_at ORDER BY whole_row) AS variant
    FROM reporting_sales whole_row
)
GROUP BY 1
HAVING exact_copies + conflicting_versions + rows_past_mark > 0
