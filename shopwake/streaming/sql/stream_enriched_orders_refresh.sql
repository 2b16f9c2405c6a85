WITH cards AS (SELECT * FROM {{customer_cards}} QUALIFY seq = max(seq) OVER (PARTITION BY id))
SELECT o.id AS order_id, order_ref, customer_id, total_amount, status, cards.* EXCLUDE (id, seq)
FROM {{current_orders}} o
LEFT JOIN cards ON cards.id = o.customer_id
