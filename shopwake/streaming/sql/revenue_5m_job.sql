WITH clocked AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, created_at) AS window_start,
        window_start + INTERVAL 305 SECOND AS closes_at,
        max(created_at) OVER (ORDER BY seq) AS clock, max(created_at) OVER () AS final_clock
    FROM {{decode_order_topic}}
), sale AS (
    SELECT * FROM clocked WHERE op <> 'd' AND status <> 'CANCELLED' AND clock < closes_at AND closes_at <= final_clock
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, coalesce(version.category, 'UNKNOWN') AS category,
    count(*) AS order_count, sum(total_amount)::DOUBLE AS total_revenue,
    sum(total_amount)::DOUBLE / count(total_amount) AS avg_order_value
FROM sale
LEFT JOIN {{decode_product_topic}} version ON version.id = sale.product_id
GROUP BY 1, 2, 3
