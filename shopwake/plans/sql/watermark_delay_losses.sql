WITH clocks AS (
    SELECT seq, max(created_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM {{order_log}}
), judged AS (
    SELECT *, clock >= window_start + to_seconds(300 + delay_seconds) AS late
    FROM (SELECT *, unnest([5, 60, 300, 3600, 86400]) AS delay_seconds FROM {{counted_changes}})
    JOIN clocks USING (seq)
)
SELECT delay_seconds, op, count(*) AS change_count, count(*) FILTER (late) AS late_count,
    coalesce(sum(total_amount) FILTER (late), 0)::DECIMAL(22, 2) AS late_amount
FROM judged
GROUP BY ALL
