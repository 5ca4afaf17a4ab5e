SELECT date_trunc('hour', committed_at) AS hour_start, count(*) AS total_changes,
       count(DISTINCT sale_id) AS sales_touched, count(*) FILTER (is_delete) AS deletes,
       count(*) FILTER (NOT is_delete AND updated_at IS NULL) AS unstamped_writes,
       count(*) FILTER (NOT is_delete AND updated_at < committed_at - INTERVAL 1 HOUR)
           AS lagging_writes
FROM (SELECT DISTINCT * FROM source_changes)
GROUP BY 1
