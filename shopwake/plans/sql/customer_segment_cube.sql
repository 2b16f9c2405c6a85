WITH joined AS (
    SELECT c.id, coalesce(c.tier, 'UNKNOWN') AS by_tier, coalesce(c.city, 'UNKNOWN') AS by_city,
        o.customer_id AS buyer_id, o.total_amount
    FROM {{customers_current}} c
    LEFT JOIN {{live_orders}} o ON o.customer_id = c.id
)
SELECT ['tier_city', 'tier', 'city', 'total'][grouping(by_tier, by_city) + 1] AS segment_level,
    coalesce(by_tier, 'ALL') AS tier, coalesce(by_city, 'ALL') AS city,
    count(DISTINCT id) AS customer_count, count(DISTINCT buyer_id) AS buyer_count, count(buyer_id) AS order_count,
    coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS total_spend
FROM joined
GROUP BY CUBE (by_tier, by_city)
HAVING count(*) > 0
