-- The table after all messages have been read as one batch, in which none is late.
WITH sales AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, created_at) AS window_start
    FROM {{decode_order_topic}}
    WHERE op <> 'd' AND status <> 'CANCELLED'
    QUALIFY window_start + INTERVAL 305 SECOND <= max(created_at) OVER ()
), products AS (
    SELECT id, category
    FROM {{decode_product_topic}}
    QUALIFY seq = max(seq) OVER (PARTITION BY id) AND op IS DISTINCT FROM 'd'
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, coalesce(category, 'UNKNOWN') AS category,
    count(*) AS order_count, sum(total_amount)::DOUBLE AS total_revenue,
    sum(total_amount)::DOUBLE / count(total_amount) AS avg_order_value
FROM sales
LEFT JOIN products ON products.id = sales.product_id
GROUP BY 1, 2, 3
