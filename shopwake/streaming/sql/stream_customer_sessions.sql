WITH orders AS (
    SELECT DISTINCT id, customer_id, created_at, total_amount
    FROM {{order_log}}
    WHERE op = 'c' AND id IS NOT NULL AND customer_id IS NOT NULL AND created_at IS NOT NULL
), paused AS (
    SELECT *,
        created_at > lag(created_at) OVER (PARTITION BY customer_id ORDER BY created_at) + INTERVAL 30 MINUTE AS pause
    FROM orders
), numbered AS (
    SELECT *, count(*) FILTER (pause) OVER (PARTITION BY customer_id ORDER BY created_at) AS session_no FROM paused
)
SELECT customer_id, min(created_at) AS first_order_at, max(created_at) AS last_order_at, count(*) AS order_count,
    coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS total_amount
FROM numbered
GROUP BY customer_id, session_no
