SELECT source_table, seq, arrived_at, op, source_ts_ms, id FROM {{decoded_messages}}
