WITH counted AS {{counted_changes}}, terms AS (
    SELECT 'paired' AS figure, c.created_at, total_amount
    FROM counted c LEFT JOIN {{product_log}} p ON p.id = c.product_id
    UNION ALL
    SELECT 'change', created_at, total_amount FROM counted
    UNION ALL
    SELECT 'booked', created_at, total_amount FROM counted WHERE id IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY id)
    UNION ALL
    SELECT 'net', created_at, total_amount FROM {{live_orders}} WHERE created_at IS NOT NULL
)
SELECT created_at::DATE AS order_date,
    coalesce(sum(total_amount) FILTER (figure = 'paired'), 0)::DECIMAL(22, 2) AS paired_revenue,
    coalesce(sum(total_amount) FILTER (figure = 'change'), 0)::DECIMAL(22, 2) AS change_revenue,
    coalesce(sum(total_amount) FILTER (figure = 'booked'), 0)::DECIMAL(22, 2) AS booked_revenue,
    coalesce(sum(total_amount) FILTER (figure = 'net'), 0)::DECIMAL(22, 2) AS net_revenue
FROM terms
GROUP BY ALL
