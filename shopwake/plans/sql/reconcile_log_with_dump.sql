WITH exports AS (
    SELECT * REPLACE (timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at)
    FROM (
        SELECT 'orders' AS source_table, * FROM order_dump
        UNION ALL BY NAME SELECT 'customers' AS source_table, * FROM customer_dump
        UNION ALL BY NAME SELECT 'products' AS source_table, * FROM product_dump)
), logs AS (
    SELECT source_table, id, to_json(l) AS logged
    FROM {{all_logs}} l
    JOIN (SELECT source_table, max(dumped_at) AS cut FROM exports GROUP BY ALL) USING (source_table)
    WHERE id IS NOT NULL AND source_ts_ms * 1000 < epoch_us(cut)
    QUALIFY row_number() OVER (PARTITION BY source_table, id ORDER BY source_ts_ms DESC, seq DESC) = 1 AND NOT deleted
), compared AS (
    SELECT source_table, id,
        CASE WHEN logged IS NULL THEN 'missing_in_log' WHEN dumped IS NULL THEN 'missing_in_dump' ELSE 'different' END
            AS finding,
        list_filter(json_keys(dumped),
            lambda name: name <> 'dumped_at' AND (dumped ->> name) IS DISTINCT FROM (logged ->> name)) AS names
    FROM logs
    FULL JOIN (SELECT source_table, id, to_json(exports) AS dumped FROM exports) USING (source_table, id)
)
SELECT source_table, id, finding,
    CASE WHEN finding = 'different' THEN array_to_string(list_sort(names), ',') END AS differing_columns
FROM compared
WHERE finding <> 'different' OR len(names) > 0
