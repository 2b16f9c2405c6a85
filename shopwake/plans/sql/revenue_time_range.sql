SELECT *,
    coalesce(sum(total_revenue::DECIMAL(22, 2)) OVER (PARTITION BY category ORDER BY window_start), 0)::DOUBLE
        AS running_revenue
FROM {{revenue_5m_job}}
WHERE window_start >= TIMESTAMP '2025-05-05 09:00:00' AND window_start < TIMESTAMP '2025-05-05 17:00:00'
