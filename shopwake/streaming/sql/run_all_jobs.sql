SELECT 'enriched-orders' AS output_name, count(*) AS document_count FROM {{enriched_orders_job}}
UNION ALL SELECT 'revenue-5m', count(*) FROM {{revenue_5m_job}}
UNION ALL SELECT 'customer-360', count(*) FROM {{customer_360_job}}
