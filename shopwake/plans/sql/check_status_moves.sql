WITH moves AS (
    SELECT id, lag(status) OVER (PARTITION BY id ORDER BY source_ts_ms, seq) AS from_status, status AS to_status
    FROM {{order_log}}
    WHERE id IS NOT NULL AND status IS NOT NULL AND source_ts_ms IS NOT NULL AND NOT deleted
)
SELECT from_status, to_status, count(*) AS move_count, count(DISTINCT id) AS order_count,
    [from_status, to_status] IN (['PLACED', 'CONFIRMED'], ['CONFIRMED', 'SHIPPED'], ['SHIPPED', 'DELIVERED'])
        OR (from_status IN ('PLACED', 'CONFIRMED', 'SHIPPED') AND to_status = 'CANCELLED') AS allowed
FROM moves
WHERE from_status <> to_status
GROUP BY from_status, to_status
