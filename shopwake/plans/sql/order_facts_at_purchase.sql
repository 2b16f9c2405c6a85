WITH customers AS (
    SELECT * FROM {{customer_log}} QUALIFY seq = max(seq) OVER (PARTITION BY id, source_ts_ms)
), products AS (
    SELECT * FROM {{product_log}} QUALIFY seq = max(seq) OVER (PARTITION BY id, source_ts_ms)
)
SELECT o.id AS order_id, o.created_at, o.status, o.unit_price, o.total_amount,
    if(c.deleted, NULL, c.tier) AS tier, if(c.deleted, NULL, c.city) AS city,
    if(p.deleted, NULL, p.category) AS category, if(p.deleted, NULL, p.price) AS list_price,
    list_price - o.unit_price AS price_gap
FROM {{current_orders}} o
ASOF LEFT JOIN customers c ON c.id = o.customer_id AND c.source_ts_ms * 1000 <= epoch_us(o.created_at)
ASOF LEFT JOIN products p ON p.id = o.product_id AND p.source_ts_ms * 1000 <= epoch_us(o.created_at)
