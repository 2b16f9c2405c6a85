WITH fields AS (
    SELECT source_table, arrived_at, image, unnest(json_keys(image)) AS field_name FROM {{topic_messages}}
), declarations (source_table, names) AS (VALUES
    ('orders', ['order_ref', 'customer_id', 'product_id', 'quantity', 'unit_price', 'total_amount', 'currency',
        'status', 'channel']),
    ('customers', ['email', 'first_name', 'last_name', 'city', 'country', 'tier']),
    ('products', ['sku', 'name', 'category', 'price', 'stock'])
)
SELECT source_table, field_name,
    CASE
        WHEN json_type(image -> field_name) = 'VARCHAR' THEN 'string'
        WHEN json_type(image -> field_name) IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(image -> field_name))
    END AS json_type,
    count(*) AS message_count, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
    list_contains(['id', 'created_at', 'updated_at'] || names, field_name) AS declared
FROM fields JOIN declarations USING (source_table)
WHERE NOT starts_with(field_name, '__')
GROUP BY ALL
