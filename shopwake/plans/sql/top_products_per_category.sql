WITH products AS (
    SELECT category, product_id, count(*) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS units,
        coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS revenue
    FROM {{categorised_orders}}
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id))::INTEGER AS revenue_rank,
    product_id, order_count, units, revenue,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY category), 0)::DOUBLE AS category_share
FROM products
QUALIFY revenue_rank <= 10
