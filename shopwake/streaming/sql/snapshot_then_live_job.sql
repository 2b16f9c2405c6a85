-- The three jobs' own statements, over topics that are made of the exports and the changes committed since.
WITH dumps AS (
    SELECT 1 AS place, * FROM customer_dump
    UNION ALL BY NAME SELECT 2 AS place, * FROM product_dump
    UNION ALL BY NAME SELECT 3 AS place, * FROM order_dump
), logs AS (
    SELECT 1 AS place, * FROM {{customer_log}}
    UNION ALL BY NAME SELECT 2 AS place, * FROM {{product_log}}
    UNION ALL BY NAME SELECT 3 AS place, * FROM {{order_log}}
), fed AS (
    SELECT * REPLACE (timezone('UTC', created_at) AS created_at), timezone('UTC', dumped_at) AS arrived_at, 'r' AS op
    FROM dumps
    UNION ALL BY NAME
    SELECT logs.*
    FROM logs
    LEFT JOIN (SELECT place, max(dumped_at) AS taken_at FROM dumps GROUP BY place) USING (place)
    WHERE source_ts_ms IS NOT NULL AND coalesce(source_ts_ms::HUGEINT * 1000 >= epoch_us(taken_at), true)
), numbered AS MATERIALIZED (
    SELECT place, row_number() OVER (ORDER BY fed.seq NULLS FIRST, place, created_at NULLS FIRST, id) AS seq,
        arrived_at, to_json(fed)::VARCHAR AS payload
    FROM fed
),
customer_topic AS (FROM numbered WHERE place = 1),
product_topic AS (FROM numbered WHERE place = 2),
order_topic AS (FROM numbered WHERE place = 3)
SELECT 'enriched-orders' AS output_name, order_id::VARCHAR AS doc_id, * FROM {{enriched_orders_job}}
UNION ALL BY NAME
SELECT 'revenue-5m' AS output_name, epoch_ms(window_start) || '_' || category AS doc_id, * FROM {{revenue_5m_job}}
UNION ALL BY NAME
SELECT 'customer-360' AS output_name, customer_id::VARCHAR AS doc_id, * FROM {{customer_360_job}}
