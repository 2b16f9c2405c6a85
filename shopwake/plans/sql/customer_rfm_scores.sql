WITH buyers AS (
    SELECT customer_id, max(created_at) AS last_order_time, count(*) AS order_count,
        coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS total_spend
    FROM {{purchases}}
    GROUP BY ALL
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_order_time) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM buyers
