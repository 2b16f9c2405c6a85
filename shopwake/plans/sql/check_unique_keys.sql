WITH held (source_table, column_name, value, id) AS (
    SELECT 'orders', 'order_ref', order_ref, id FROM {{current_orders}}
    UNION ALL SELECT 'customers', 'email', email, id FROM {{customers_current}}
    UNION ALL SELECT 'products', 'sku', sku, id FROM {{current_products}}
)
SELECT source_table, translate(value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shared_value,
    column_name, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM held
WHERE value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
