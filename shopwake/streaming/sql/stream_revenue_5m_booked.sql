WITH bookings AS (
    SELECT * FROM {{counted_changes}} WHERE id IS NOT NULL QUALIFY seq = min(seq) OVER (PARTITION BY id)
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end,
    coalesce(if(p.deleted, NULL, p.category), 'UNKNOWN') AS category, count(*) AS order_count,
    sum(total_amount)::DOUBLE AS total_revenue, sum(total_amount)::DOUBLE / count(total_amount) AS avg_order_value
FROM bookings b
ASOF LEFT JOIN {{product_log}} p ON p.id = b.product_id AND p.seq <= b.seq
GROUP BY 1, 2, 3
