SELECT seq, arrived_at, op, source_ts_ms, id, image ->> 'sku' AS sku, image ->> 'name' AS name,
    image ->> 'category' AS category, price, stock, created_at, updated_at
FROM {{decoded_messages}}
WHERE source_table = 'products'
