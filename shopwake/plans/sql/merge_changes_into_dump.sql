WITH exported AS (
    SELECT * EXCLUDE (dumped_at)
        REPLACE (timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at)
    FROM order_dump
), applied AS (
    SELECT * FROM {{order_log}}
    WHERE id IS NOT NULL AND source_ts_ms * 1000 >= (SELECT epoch_us(max(dumped_at)) FROM order_dump)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_ts_ms DESC, seq DESC) = 1
)
SELECT *, 'kept' AS merge_action FROM exported WHERE id NOT IN (SELECT id FROM applied)
UNION ALL BY NAME
SELECT * EXCLUDE (seq, arrived_at, op, source_ts_ms, deleted),
    if(id IN (SELECT id FROM exported), 'updated', 'inserted') AS merge_action
FROM applied
WHERE NOT deleted
