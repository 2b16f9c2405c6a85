WITH links AS (
    UNPIVOT (SELECT id AS order_id, customer_id, product_id FROM {{current_orders}})
    ON customer_id, product_id INTO NAME column_name VALUE missing_id
), parents (column_name, missing_id, deleted) AS (
    SELECT 'customer_id', id, arg_max(deleted, seq) FROM {{customer_log}} GROUP BY id
    UNION ALL
    SELECT 'product_id', id, arg_max(deleted, seq) FROM {{product_log}} GROUP BY id
)
SELECT order_id, column_name, missing_id, if(deleted, 'deleted', 'never_seen') AS reason
FROM links LEFT JOIN parents USING (column_name, missing_id)
WHERE deleted IS NOT FALSE
