SELECT * EXCLUDE (seq, arrived_at, op, source_ts_ms, deleted), seq AS last_seq FROM {{current_orders}}
