SELECT 'orders' AS source_table, * FROM {{order_log}}
UNION ALL BY NAME
SELECT 'customers' AS source_table, * FROM {{customer_log}}
UNION ALL BY NAME
SELECT 'products' AS source_table, * FROM {{product_log}}
