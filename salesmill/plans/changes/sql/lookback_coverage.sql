-- uses: late_change_audit
SELECT ((epoch_us(mark) - epoch_us(updated_at)) // 86_400_000_000 + 1)::INT AS lookback_days,
       count(DISTINCT change_id) AS late_writes,
       sum(late_writes) OVER (ORDER BY lookback_days) / sum(late_writes) OVER () AS recovered_share
FROM source_changes
JOIN (SELECT commit_date, mark FROM late_change_audit) ON commit_date = committed_at::DATE
WHERE NOT is_delete AND updated_at <= mark
GROUP BY 1
