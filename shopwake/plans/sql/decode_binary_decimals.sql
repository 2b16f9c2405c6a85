WITH images AS (
    SELECT seq, op, coalesce(new_image, old_image) AS fields
    FROM {{shop_envelopes}}
    WHERE source_table = 'orders' AND coalesce(new_image, old_image) IS NOT NULL
), encoded AS (
    SELECT seq, name, hex(TRY(from_base64(fields ->> name))) AS digits
    FROM (SELECT *, unnest(['unit_price', 'total_amount']) AS name FROM images)
    WHERE json_type(fields -> name) = 'VARCHAR'
), amounts AS (
    SELECT seq, name,
        TRY_CAST('0x' || digits AS UBIGINT)::HUGEINT - if(digits >= '8', 1::HUGEINT << (4 * length(digits)), 0) AS cents
    FROM encoded
    WHERE length(digits) BETWEEN 2 AND 16
)
SELECT i.seq, op,
    TRY_CAST(regexp_extract(fields ->> 'id', '^-?\d+$') AS BIGINT) AS order_id,
    TRY_CAST(regexp_extract(fields ->> 'quantity', '^-?\d+$') AS INTEGER) AS quantity,
    TRY_CAST(u.cents::DECIMAL(20, 0) * 0.01 AS DECIMAL(10, 2)) AS unit_price,
    TRY_CAST(t.cents::DECIMAL(20, 0) * 0.01 AS DECIMAL(12, 2)) AS total_amount
FROM images i
LEFT JOIN amounts u ON u.seq = i.seq AND u.name = 'unit_price'
LEFT JOIN amounts t ON t.seq = i.seq AND t.name = 'total_amount'
