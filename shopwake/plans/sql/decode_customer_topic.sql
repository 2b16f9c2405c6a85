SELECT seq, arrived_at, op, source_ts_ms, id, image ->> 'email' AS email, image ->> 'first_name' AS first_name,
    image ->> 'last_name' AS last_name, image ->> 'city' AS city, image ->> 'country' AS country,
    image ->> 'tier' AS tier, created_at, updated_at
FROM {{decoded_messages}}
WHERE source_table = 'customers'
