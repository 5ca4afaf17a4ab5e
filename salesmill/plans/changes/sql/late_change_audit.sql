WITH changes AS (
    SELECT DISTINCT *, committed_at::DATE AS commit_date FROM source_changes
), marks AS (
    SELECT commit_date,
           greatest(
               (SELECT max(updated_at) FROM source_sales),
               (SELECT max(updated_at) FROM changes c
                WHERE NOT is_delete AND c.commit_date < d.commit_date)
           ) AS mark
    FROM (SELECT DISTINCT commit_date FROM changes) d
)
SELECT commit_date, mark, count(*) AS total_changes, count(*) FILTER (is_delete) AS deletes,
       count(*) FILTER (NOT is_delete AND updated_at IS NULL) AS unstamped_writes,
       count(*) FILTER (NOT is_delete AND updated_at <= mark) AS late_writes,
       min(updated_at) FILTER (NOT is_delete AND updated_at <= mark) AS oldest_late_stamp
FROM changes JOIN marks USING (commit_date)
GROUP BY 1, 2
