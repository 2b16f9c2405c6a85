SELECT source_table, time_bucket(INTERVAL 5 MINUTE, arrived_at) AS window_start,
    count(*) FILTER (op = 'c') AS creates, count(*) FILTER (op = 'u') AS updates,
    count(*) FILTER (op = 'd') AS deletes, count(*) FILTER (op = 'r') AS snapshot_reads,
    count(*) FILTER (op IS NULL OR op NOT IN ('c', 'u', 'd', 'r')) AS other_ops, max(lag_ms) AS max_lag_ms
FROM {{deliveries}}
GROUP BY ALL
