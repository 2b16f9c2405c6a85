SELECT id, image ->> 'status' AS status, total_amount, image ->> 'coupon_code' AS coupon_code,
    image ->> 'gift_note' AS gift_note
FROM {{decoded_messages}}
WHERE source_table = 'orders' AND id IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY id) AND op IS DISTINCT FROM 'd'
