WITH mandatory AS (
    SELECT source_table, unnest(names) AS column_name
    FROM (VALUES
        ('customers', ['id', 'email', 'first_name', 'last_name', 'city', 'country', 'tier']),
        ('products', ['id', 'sku', 'name', 'category', 'price', 'stock']),
        ('orders', ['id', 'order_ref', 'customer_id', 'product_id', 'quantity', 'unit_price', 'currency', 'status',
            'channel'])) AS tables (source_table, names)
)
SELECT source_table, column_name, count(seq) AS rows_checked,
    count(seq) FILTER ((fields ->> column_name) IS NULL) AS null_rows,
    min(seq) FILTER ((fields ->> column_name) IS NULL) AS first_seq
FROM mandatory
LEFT JOIN (SELECT source_table, seq, to_json(l) AS fields FROM {{all_logs}} l) USING (source_table)
GROUP BY ALL
