-- The envelopes of the shop's three tables. An image is null unless it is an object.
WITH opened AS (
    SELECT seq, timezone('UTC', arrived_at) AS arrived_at, payload, doc ->> '$.source.db' AS db,
        doc ->> '$.source.table' AS source_table, doc ->> 'op' AS op,
        TRY_CAST(regexp_extract(doc ->> '$.source.ts_ms', '^-?\d+$') AS BIGINT) AS source_ts_ms,
        CASE WHEN json_type(doc, '$.before') = 'OBJECT' THEN (doc -> '$.before') END AS old_image,
        CASE WHEN json_type(doc, '$.after') = 'OBJECT' THEN (doc -> '$.after') END AS new_image
    FROM (SELECT *, TRY_CAST(payload AS JSON) AS doc FROM capture_envelopes)
)
SELECT *, if(op = 'd', old_image, new_image) AS image,
    TRY_CAST(regexp_extract(image ->> 'id', '^-?\d+$') AS BIGINT) AS row_id
FROM opened
WHERE db = 'ecommerce' AND source_table IN ('orders', 'customers', 'products')
