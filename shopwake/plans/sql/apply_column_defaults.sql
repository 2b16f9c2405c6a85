WITH defaults (source_table, column_name, default_value) AS (VALUES
    ('customers', 'country', 'AE'), ('customers', 'tier', 'STANDARD'), ('products', 'stock', '100'),
    ('orders', 'quantity', '1'), ('orders', 'currency', 'AED'), ('orders', 'status', 'PLACED'),
    ('orders', 'channel', 'WEB')
), cells AS (
    SELECT source_table, column_name, default_value, to_json(l) ->> column_name AS value
    FROM {{all_logs}} l JOIN defaults USING (source_table)
)
SELECT source_table, column_name, coalesce(value, default_value) AS column_value, count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS filled_count
FROM cells
GROUP BY ALL
