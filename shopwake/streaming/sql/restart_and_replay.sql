WITH cut AS (
    SELECT min(seq) AS seq
    FROM {{topic_messages}}
    WHERE source_table <> 'products' AND arrived_at >= TIMESTAMP '2025-05-05 12:00:00'
), staged AS (
    SELECT * FROM (SELECT *, unnest(['stopped', 'resumed', 'replayed']) AS stage FROM {{order_documents}})
    WHERE stage <> 'stopped' OR coalesce(seq < (SELECT seq FROM cut), true)
    QUALIFY seq = max(seq) OVER (PARTITION BY stage, order_id)
)
SELECT stage, status, count(*) AS document_count, count(customer_email) AS enriched_count,
    sum(total_amount::DECIMAL(22, 2))::DOUBLE AS total_amount
FROM staged
GROUP BY stage, status
