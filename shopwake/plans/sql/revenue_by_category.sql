SELECT category, count(*) AS window_count, sum(order_count)::BIGINT AS order_count,
    sum(total_revenue::DECIMAL(22, 2))::DOUBLE AS total_revenue
FROM {{revenue_5m_job}}
GROUP BY category
