WITH orders AS (
    SELECT customer_id, total_amount, date_trunc('week', created_at)::DATE AS order_week,
        date_trunc('week', min(created_at) OVER (PARTITION BY customer_id))::DATE AS cohort_week
    FROM {{purchases}}
), cohorts AS (
    SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM orders GROUP BY ALL
)
SELECT cohort_week, ((order_week - cohort_week) // 7)::INTEGER AS weeks_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_size AS retention,
    coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS revenue
FROM orders JOIN cohorts USING (cohort_week)
GROUP BY 1, 2, 3
