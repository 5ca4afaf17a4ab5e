SELECT * FROM source_sales ANTI JOIN source_changes USING (sale_id)
UNION ALL
SELECT * EXCLUDE (change_id, committed_at, is_delete)
FROM source_changes
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY committed_at DESC, change_id DESC) = 1
    AND NOT is_delete
