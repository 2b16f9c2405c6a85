SELECT time_bucket(INTERVAL 5 MINUTE, created_at) AS window_start, window_start + INTERVAL 5 MINUTE AS window_end,
    category, count(*) AS order_count, sum(total_amount)::DOUBLE AS total_revenue,
    sum(total_amount)::DOUBLE / count(total_amount) AS avg_order_value
FROM {{categorised_orders}}
WHERE created_at IS NOT NULL
GROUP BY 1, 3
