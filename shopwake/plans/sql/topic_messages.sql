-- Every message with its payload as a JSON object (doc) and its row image, where it has them.
WITH messages AS (
    SELECT 'orders' AS source_table, * FROM order_topic
    UNION ALL SELECT 'customers', * FROM customer_topic
    UNION ALL SELECT 'products', * FROM product_topic
), parsed AS (
    SELECT * REPLACE (timezone('UTC', arrived_at) AS arrived_at),
        CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN TRY_CAST(payload AS JSON) END AS doc
    FROM messages
)
SELECT *,
    CASE
        WHEN NOT json_exists(doc, '$.after') THEN doc
        WHEN json_type(doc, '$.after') = 'OBJECT' THEN (doc -> '$.after')
        WHEN json_type(doc, '$.before') = 'OBJECT' THEN (doc -> '$.before')
    END AS image
FROM parsed
