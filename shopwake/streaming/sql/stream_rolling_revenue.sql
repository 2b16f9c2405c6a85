WITH orders AS (
    SELECT DISTINCT id, created_at, channel, total_amount
    FROM {{order_log}}
    WHERE op = 'c' AND id IS NOT NULL AND created_at IS NOT NULL
), windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, created_at) - to_minutes(unnest(range(0, 60, 5))) AS window_start
    FROM orders
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, coalesce(channel, 'UNKNOWN') AS channel,
    count(*) AS order_count, coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS total_revenue
FROM windowed
GROUP BY 1, 2, 3
