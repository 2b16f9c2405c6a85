WITH journeys AS (
    SELECT id, list(status) AS statuses, min(source_ts_ms) FILTER (status = 'DELIVERED') AS delivered_ms
    FROM {{order_log}}
    GROUP BY id
), weeks AS (
    SELECT date_trunc('week', created_at)::DATE AS week_start, coalesce(channel, 'UNKNOWN') AS channel,
        count(*) AS order_count,
        count(*) FILTER (list_contains(statuses, 'CONFIRMED')) AS confirmed,
        count(*) FILTER (list_contains(statuses, 'SHIPPED')) AS shipped,
        count(*) FILTER (list_contains(statuses, 'DELIVERED')) AS delivered,
        count(*) FILTER (list_contains(statuses, 'CANCELLED')) AS cancelled,
        list_sort(list(floor((delivered_ms * 1000 - epoch_us(created_at)) / 1000000)::BIGINT)
            FILTER (delivered_ms IS NOT NULL)) AS times
    FROM {{current_orders}} JOIN journeys USING (id)
    WHERE created_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT * EXCLUDE (times), times[(len(times) + 1) // 2] AS median_delivery_seconds,
    times[(9 * len(times) + 9) // 10] AS p90_delivery_seconds
FROM weeks
