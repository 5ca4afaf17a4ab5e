-- uses: reporting_compaction, pending_sales
SELECT * FROM reporting_compaction ANTI JOIN pending_sales USING (sale_id)
UNION ALL
SELECT * EXCLUDE (is_new) FROM pending_sales
