WITH events AS (
    SELECT *, NOT is_delete AND status IS NOT DISTINCT FROM 'Pending' AS is_pending,
           row_number() OVER (PARTITION BY sale_id ORDER BY committed_at, change_id) AS number
    FROM source_changes
), spells AS (
    SELECT sale_id, region, net_amount, committed_at AS pending_since,
           (SELECT min(later.committed_at) FROM events later
            WHERE later.sale_id = opening.sale_id AND later.number > opening.number
              AND NOT later.is_pending) AS settled_at
    FROM (
        FROM events WHERE is_pending QUALIFY number = min(number) OVER (PARTITION BY sale_id)
    ) opening
)
SELECT *
FROM spells
WHERE coalesce(settled_at, (SELECT max(committed_at) FROM source_changes))
    > pending_since + INTERVAL 168 HOUR
