WITH changes AS {{order_log}}, states AS (
    SELECT backlog_date, changes.*
    FROM (SELECT DISTINCT arrived_at::DATE AS backlog_date FROM changes)
    JOIN changes ON arrived_at::DATE <= backlog_date
    WHERE id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY backlog_date, id)
)
SELECT backlog_date, status, count(*) AS order_count, coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS open_amount
FROM states
WHERE NOT deleted AND status IN ('PLACED', 'CONFIRMED', 'SHIPPED')
GROUP BY ALL
