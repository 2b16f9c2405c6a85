WITH envelopes AS (
    SELECT DISTINCT ON (payload) *
    FROM {{shop_envelopes}}
    WHERE source_table = 'orders' AND source_ts_ms IS NOT NULL
), flows AS (
    SELECT source_ts_ms, new_image AS fields, 1 AS direction FROM envelopes
    UNION ALL
    SELECT source_ts_ms, old_image, -1 FROM envelopes
)
SELECT date_trunc('hour', epoch_ms(source_ts_ms)) AS hour_start, coalesce(fields ->> 'status', 'UNKNOWN') AS status,
    count(*) FILTER (direction = 1) AS entered_count, count(*) FILTER (direction = -1) AS left_count,
    coalesce(sum(direction * TRY_CAST(regexp_extract(fields ->> 'quantity', '^-?\d+$') AS BIGINT)), 0)::BIGINT
        AS net_units
FROM flows
WHERE fields IS NOT NULL
GROUP BY ALL
