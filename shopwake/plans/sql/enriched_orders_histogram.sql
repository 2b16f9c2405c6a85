SELECT date_trunc('hour', event_time) AS hour_start, coalesce(customer_tier, 'UNKNOWN') AS customer_tier,
    count(*) AS document_count, count(*) FILTER (customer_email IS NULL) AS unenriched_count,
    sum(total_amount::DECIMAL(22, 2))::DOUBLE AS total_amount
FROM {{enriched_orders_job}}
GROUP BY 1, 2
