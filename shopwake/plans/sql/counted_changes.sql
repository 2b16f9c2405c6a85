SELECT *, time_bucket(INTERVAL 5 MINUTE, created_at) AS window_start
FROM {{order_log}}
WHERE op <> 'd' AND status <> 'CANCELLED' AND created_at IS NOT NULL
