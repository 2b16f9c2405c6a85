WITH changes AS (
    SELECT source_table, seq, source_ts_ms, floor(epoch_us(arrived_at) / 1000)::BIGINT AS arrived_ms FROM {{all_logs}}
), silences AS (
    SELECT lag(arrived_ms) OVER (ORDER BY arrived_ms) AS paused_ms, arrived_ms AS resumed_ms FROM changes
)
SELECT epoch_ms(paused_ms) AS paused_at, epoch_ms(resumed_ms) AS resumed_at, count(*) AS held_changes,
    max(arrived_ms - source_ts_ms) AS max_lag_ms, epoch_ms(max(arrived_ms)) AS caught_up_at
FROM silences
JOIN changes ON source_ts_ms > paused_ms AND source_ts_ms + 60000 <= resumed_ms AND arrived_ms >= resumed_ms
GROUP BY paused_ms, resumed_ms
