-- Every row image, with the number and time fields of all three tables decoded.
WITH texts AS (
    SELECT source_table, seq, arrived_at, image,
        coalesce(doc ->> '__op', doc ->> 'op') AS op,
        coalesce(doc ->> '__source_ts_ms', doc ->> '$.source.ts_ms') AS source_ts_ms,
        image ->> 'id' AS id, image ->> 'customer_id' AS customer_id, image ->> 'product_id' AS product_id,
        image ->> 'quantity' AS quantity, image ->> 'stock' AS stock,
        image ->> 'unit_price' AS unit_price, image ->> 'price' AS price, image ->> 'total_amount' AS total_amount,
        image ->> 'created_at' AS created_at, image ->> 'updated_at' AS updated_at
    FROM {{topic_messages}}
    WHERE image IS NOT NULL
)
SELECT source_table, seq, arrived_at, image, op,
    TRY_CAST(regexp_extract(COLUMNS('^(source_ts_ms|id|customer_id|product_id)$'), '^-?\d+$') AS BIGINT),
    TRY_CAST(regexp_extract(COLUMNS('^(quantity|stock)$'), '^-?\d+$') AS INTEGER),
    TRY_CAST(regexp_extract(COLUMNS('price$'), '^-?\d+(\.\d+)?$') AS DECIMAL(10, 2)),
    TRY_CAST(regexp_extract(total_amount, '^-?\d+(\.\d+)?$') AS DECIMAL(12, 2)) AS total_amount,
    CASE
        WHEN regexp_full_match(COLUMNS('ated_at$'), '-?\d{1,14}')
            THEN epoch_ms(TRY_CAST(COLUMNS('ated_at$') AS BIGINT))
        WHEN regexp_full_match(COLUMNS('ated_at$'), '[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)')
            THEN timezone('UTC', TRY_CAST(COLUMNS('ated_at$') AS TIMESTAMPTZ))
        WHEN regexp_full_match(COLUMNS('ated_at$'), '[\d-]{10} [\d:]{8}(\.\d+)?')
            THEN TRY_CAST(COLUMNS('ated_at$') AS TIMESTAMP)
    END
FROM texts
