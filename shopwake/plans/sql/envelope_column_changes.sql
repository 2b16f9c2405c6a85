WITH fields AS (
    SELECT *, unnest(list_distinct(json_keys(old_image) || json_keys(new_image))) AS column_name
    FROM {{shop_envelopes}}
    WHERE op = 'u' AND old_image IS NOT NULL AND new_image IS NOT NULL
)
SELECT seq, column_name, source_table, row_id,
    old_image ->> column_name AS old_value, new_image ->> column_name AS new_value
FROM fields
WHERE old_value IS DISTINCT FROM new_value
