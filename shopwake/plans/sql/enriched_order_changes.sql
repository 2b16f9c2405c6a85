SELECT o.seq, o.id AS order_id, o.customer_id, o.status, o.total_amount, c.* EXCLUDE (id, seq)
FROM {{order_log}} o
ASOF LEFT JOIN {{customer_cards}} c ON c.id = o.customer_id AND c.seq <= o.seq
WHERE NOT o.deleted
