WITH orders AS (
    SELECT customer_id, channel, seq, count(*) OVER (PARTITION BY customer_id, channel) AS uses
    FROM {{live_orders}}
    WHERE customer_id IS NOT NULL AND channel IS NOT NULL
)
SELECT customer_id, count(*) AS order_count, last(channel ORDER BY seq) AS latest_channel,
    last(channel ORDER BY uses, seq) AS usual_channel, max(uses) / count(*) AS usual_share
FROM orders
GROUP BY ALL
