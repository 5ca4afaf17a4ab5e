-- uses: reporting_compaction, sales_mark
SELECT *,
       if(sale_id IN (SELECT sale_id FROM reporting_compaction), 'update', 'insert') AS action,
       coalesce(updated_at <= (FROM sales_mark), false) AS is_late
FROM (FROM source_sales EXCEPT FROM reporting_compaction)
WHERE updated_at > coalesce((FROM sales_mark) - INTERVAL 168 HOUR, '-infinity')
