WITH hourly AS (
    SELECT date_trunc('hour', created_at) AS hour_start, sum(total_amount) AS amount
    FROM {{live_orders}}
    WHERE created_at IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(hour_start) - INTERVAL 7 DAY, max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM hourly
), compared AS (
    SELECT hour_start, coalesce(amount, 0)::DECIMAL(22, 2) AS revenue,
        (list_sort(list(coalesce(amount, 0)) OVER past_week)[4])::DECIMAL(22, 2) AS baseline
    FROM calendar LEFT JOIN hourly USING (hour_start)
    WINDOW past_week AS (PARTITION BY hour(hour_start) ORDER BY hour_start ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, if(revenue > baseline, 'spike', 'drop') AS direction
FROM compared
WHERE baseline > 0 AND (revenue > 3 * baseline OR 3 * revenue < baseline)
