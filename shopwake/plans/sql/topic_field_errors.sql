WITH fields AS (
    SELECT source_table, unnest(['id', 'created_at', 'updated_at'] || more) AS field_name
    FROM (VALUES
        ('orders', ['customer_id', 'product_id', 'quantity', 'unit_price', 'total_amount']),
        ('customers', []),
        ('products', ['price', 'stock'])) AS tables (source_table, more)
), outcomes AS (
    SELECT source_table, field_name, seq, json_type(image, '$.' || field_name) AS sent,
        (decoded ->> field_name) IS NOT NULL AS readable
    FROM fields
    LEFT JOIN (SELECT source_table, seq, image, to_json(m) AS decoded FROM {{decoded_messages}} m) USING (source_table)
)
SELECT source_table, field_name,
    count(seq) FILTER (sent IS NULL) AS absent_count,
    count(seq) FILTER (sent = 'NULL') AS null_count,
    count(seq) FILTER (sent <> 'NULL' AND NOT readable) AS unreadable_count,
    count(seq) FILTER (readable) AS readable_count
FROM outcomes
GROUP BY ALL
