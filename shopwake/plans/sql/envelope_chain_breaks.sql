WITH chained AS (
    SELECT *, lag(seq) OVER chain AS previous_seq, coalesce(lag(op) OVER chain <> 'd', false) AS row_exists,
        lag(new_image) OVER chain AS expected
    FROM {{shop_envelopes}}
    WHERE op IN ('c', 'u', 'd', 'r') AND row_id IS NOT NULL
    WINDOW chain AS (PARTITION BY source_table, row_id ORDER BY seq)
), judged AS (
    SELECT seq, source_table, row_id, op,
        CASE
            WHEN op = 'c' AND row_exists THEN 'created_twice'
            WHEN op IN ('c', 'r') THEN NULL
            WHEN NOT row_exists THEN 'no_prior_row'
            WHEN old_image IS NULL OR len(list_filter(json_keys(old_image) || json_keys(expected),
                lambda name: (old_image ->> name) IS DISTINCT FROM (expected ->> name))) > 0 THEN 'image_mismatch'
        END AS reason,
        previous_seq
    FROM chained
)
SELECT * FROM judged WHERE reason IS NOT NULL
