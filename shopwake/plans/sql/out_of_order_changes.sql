SELECT source_table, seq, id,
    max(source_ts_ms) OVER (PARTITION BY source_table, id ORDER BY seq) - source_ts_ms AS behind_ms,
    seq = max(seq) OVER (PARTITION BY source_table, id) AS is_last
FROM {{all_logs}}
WHERE id IS NOT NULL
QUALIFY behind_ms > 0
