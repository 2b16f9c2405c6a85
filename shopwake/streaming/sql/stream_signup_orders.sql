SELECT DISTINCT c.id AS customer_id, c.created_at AS signed_up_at, o.id AS order_id, o.created_at AS ordered_at,
    (epoch_us(o.created_at) - epoch_us(c.created_at)) // 1000000 AS seconds_to_order
FROM {{customer_log}} c
JOIN {{order_log}} o ON o.customer_id = c.id AND o.created_at BETWEEN c.created_at AND c.created_at + INTERVAL 1 HOUR
WHERE c.op = 'c' AND o.op = 'c' AND o.id IS NOT NULL
