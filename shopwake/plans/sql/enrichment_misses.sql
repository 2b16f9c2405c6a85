WITH customers AS {{customer_log}}, firsts AS (
    SELECT id, arg_min(arrived_at, seq) AS known_from FROM customers GROUP BY id
), misses AS (
    SELECT o.*, known_from,
        CASE
            WHEN o.customer_id IS NULL THEN 'no_customer_id'
            WHEN known_from IS NULL THEN 'never_seen'
            WHEN c.deleted THEN 'deleted'
            ELSE 'arrived_later'
        END AS reason
    FROM {{order_log}} o
    ASOF LEFT JOIN customers c ON c.id = o.customer_id AND c.seq <= o.seq
    LEFT JOIN firsts ON firsts.id = o.customer_id
    WHERE NOT o.deleted AND c.deleted IS NOT false
)
SELECT arrived_at::DATE AS arrival_date, reason, count(*) AS change_count, count(DISTINCT id) AS order_count,
    floor(max(epoch_us(known_from) - epoch_us(arrived_at)) FILTER (reason = 'arrived_later') / 1e6)::BIGINT
        AS longest_wait_seconds
FROM misses
GROUP BY ALL
