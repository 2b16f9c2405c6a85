WITH changes AS {{product_log}}, states AS (
    SELECT stock_date, changes.*
    FROM (SELECT DISTINCT arrived_at::DATE AS stock_date FROM changes)
    JOIN changes ON arrived_at::DATE <= stock_date
    WHERE id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY stock_date, id)
)
SELECT stock_date, coalesce(category, 'UNKNOWN') AS category, count(*) AS product_count,
    count(*) FILTER (stock <= 0) AS out_of_stock_count, coalesce(sum(stock), 0)::BIGINT AS units,
    coalesce(sum(stock * price::DECIMAL(21, 2)), 0)::DECIMAL(31, 2) AS stock_value
FROM states
WHERE NOT deleted
GROUP BY 1, 2
