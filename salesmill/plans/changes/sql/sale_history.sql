SELECT sale_id, sale_date, region, product_name, net_amount, status, updated_at,
       (sum((NOT is_delete)::INT) OVER events)::INT AS version_no,
       committed_at AS valid_from, lead(committed_at) OVER events AS valid_to,
       valid_to IS NULL AS is_current
FROM (
    SELECT *, false AS is_delete FROM source_sales
    UNION ALL BY NAME
    SELECT DISTINCT * FROM source_changes
)
WINDOW events AS (PARTITION BY sale_id ORDER BY committed_at NULLS FIRST, change_id)
QUALIFY NOT is_delete
