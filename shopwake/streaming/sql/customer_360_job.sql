WITH profile AS (
    SELECT * FROM (SELECT *, [email, first_name, last_name, city, tier] AS shown FROM {{decode_customer_topic}})
    QUALIFY shown IS NOT DISTINCT FROM arg_max(shown, seq) OVER (PARTITION BY id)
)
SELECT customer_id, email, first_name || ' ' || last_name AS full_name, city, tier,
    sum(total_amount)::DOUBLE AS total_spend, count(sale.id) AS order_count,
    sum(total_amount)::DOUBLE / count(total_amount) AS avg_order_value, max(sale.created_at) AS last_order_time,
    arg_max(channel, sale.seq) AS preferred_channel
FROM {{decode_order_topic}} sale
JOIN profile ON profile.id = sale.customer_id
WHERE sale.op <> 'd' AND status <> 'CANCELLED'
GROUP BY ALL
