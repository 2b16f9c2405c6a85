WITH periods AS (
    SELECT *, date_trunc(grain, created_at)::TIMESTAMP AS period_start
    FROM (SELECT *, unnest(['hour', 'day', 'week']) AS grain FROM {{categorised_orders}} WHERE created_at IS NOT NULL)
)
SELECT grain, period_start, grouping(category) = 1 AS all_categories, coalesce(category, 'ALL') AS category,
    count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
    coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS total_revenue
FROM periods
GROUP BY grain, period_start, ROLLUP (periods.category)
