SELECT customer_id, email, first_name || ' ' || last_name AS full_name, city, tier,
    sum(total_amount)::DOUBLE AS total_spend, count(*) AS order_count,
    sum(total_amount)::DOUBLE / count(total_amount) AS avg_order_value, max(sale.created_at) AS last_order_time,
    arg_max(channel, sale.seq) AS preferred_channel
FROM {{live_orders}} sale
JOIN {{customers_current}} profile ON profile.id = sale.customer_id
GROUP BY ALL
