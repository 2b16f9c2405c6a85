WITH marked AS (
    SELECT source_table, partition_id, msg_offset, payload,
        greatest(0, msg_offset - 1 - lag(msg_offset) OVER (PARTITION BY source_table, partition_id ORDER BY msg_offset))
            AS skipped,
        msg_offset > min(msg_offset) OVER (PARTITION BY source_table, partition_id, msg_key, payload) AS repeated
    FROM {{topic_messages}}
)
SELECT source_table, partition_id, count(*) AS message_count, min(msg_offset) AS first_offset,
    max(msg_offset) + 1 AS next_offset, sum(skipped)::BIGINT AS missing_offsets,
    count(*) FILTER (skipped > 0) AS gap_count, max(skipped) AS longest_gap,
    count(*) FILTER (payload IS NULL) AS tombstone_count, count(payload) FILTER (repeated) AS resent_count
FROM marked
GROUP BY ALL
