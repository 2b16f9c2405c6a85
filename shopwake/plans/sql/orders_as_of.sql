SELECT * EXCLUDE (seq, arrived_at, op, deleted)
FROM {{order_log}}
WHERE id IS NOT NULL AND source_ts_ms < epoch_ms(TIMESTAMP '2025-03-24 00:00:00')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_ts_ms DESC, seq DESC) = 1 AND NOT deleted
