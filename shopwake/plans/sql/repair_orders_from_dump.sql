WITH changes AS {{order_log}}, cut AS (
    SELECT (epoch_us(max(dumped_at)) + 999) // 1000 AS ms FROM order_dump
), dumped AS (
    SELECT id, order_ref, customer_id, product_id, quantity, unit_price, total_amount, currency, status, channel,
        timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at
    FROM order_dump
), logged AS (
    SELECT id, order_ref, customer_id, product_id, quantity, unit_price, total_amount, currency, status, channel,
        created_at, updated_at
    FROM changes
    WHERE id IS NOT NULL AND source_ts_ms < (SELECT ms FROM cut)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_ts_ms DESC, seq DESC) = 1 AND NOT deleted
), repairs AS (
    SELECT 'r' AS op, * FROM (FROM dumped EXCEPT FROM logged)
    UNION ALL
    SELECT 'd', * FROM logged ANTI JOIN dumped USING (id)
)
SELECT op, (SELECT ms FROM cut) - 1 AS source_ts_ms, * EXCLUDE (op)
FROM repairs
ANTI JOIN (FROM changes WHERE source_ts_ms >= (SELECT ms FROM cut)) USING (id)
