WITH judged AS (
    SELECT *, arrived_at >= TIMESTAMP '2025-05-06 12:00:00' - INTERVAL 24 HOUR AS kept FROM {{topic_messages}}
), by_key AS (
    SELECT *, bool_or(kept) OVER same_key AS key_kept, seq = max(seq) OVER same_key AS is_last
    FROM judged
    WINDOW same_key AS (PARTITION BY source_table, partition_id, msg_key)
)
SELECT source_table, partition_id, count(*) FILTER (NOT kept) AS expired_count, count(*) FILTER (kept) AS kept_count,
    coalesce(min(msg_offset) FILTER (kept), max(msg_offset) + 1) AS earliest_offset, max(msg_offset) + 1 AS next_offset,
    count(msg_key) FILTER (is_last AND NOT key_kept AND payload IS NOT NULL) AS lost_keys
FROM by_key
GROUP BY source_table, partition_id
