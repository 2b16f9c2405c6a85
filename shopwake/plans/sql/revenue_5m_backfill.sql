SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, coalesce(version.category, 'UNKNOWN') AS category,
    count(*) AS order_count, sum(total_amount)::DOUBLE AS total_revenue,
    sum(total_amount)::DOUBLE / count(total_amount) AS avg_order_value
FROM {{counted_changes}} sale
LEFT JOIN {{product_log}} version ON version.id = sale.product_id
GROUP BY 1, 2, 3
