WITH logs AS {{all_logs}}, exports AS (
    SELECT source_table, id, timezone('UTC', max(dumped_at) OVER (PARTITION BY source_table)) AS cut
    FROM (
        SELECT 'orders' AS source_table, id, dumped_at FROM order_dump
        UNION ALL SELECT 'customers', id, dumped_at FROM customer_dump
        UNION ALL SELECT 'products', id, dumped_at FROM product_dump)
), starts AS (
    SELECT source_table, coalesce((SELECT min(seq) FROM logs), 0)
        - if(source_table = 'orders', 0, (SELECT coalesce(max(id) - min(id) + 1, 0) FROM order_dump)) AS next_seq
    FROM exports
    GROUP BY source_table
)
SELECT source_table, next_seq - 1 - (max(id) OVER (PARTITION BY source_table) - id) AS seq, cut AS arrived_at,
    'r' AS op, (epoch_us(cut) + 999) // 1000 - 1 AS source_ts_ms, id
FROM exports JOIN starts USING (source_table)
UNION ALL
SELECT source_table, seq, arrived_at, op, source_ts_ms, id
FROM logs
LEFT JOIN (SELECT DISTINCT source_table, cut FROM exports) USING (source_table)
WHERE coalesce(source_ts_ms * 1000 >= epoch_us(cut), arrived_at >= cut, true)
