SELECT min(seq) AS seq, op, source_ts_ms, * EXCLUDE (seq, arrived_at, op, source_ts_ms, deleted)
FROM {{order_log}}
GROUP BY ALL
