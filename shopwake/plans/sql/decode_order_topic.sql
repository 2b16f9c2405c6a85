SELECT seq, arrived_at, op, source_ts_ms, id, image ->> 'order_ref' AS order_ref, customer_id, product_id, quantity,
    unit_price, total_amount, image ->> 'currency' AS currency, image ->> 'status' AS status,
    image ->> 'channel' AS channel, created_at, updated_at
FROM {{decoded_messages}}
WHERE source_table = 'orders'
