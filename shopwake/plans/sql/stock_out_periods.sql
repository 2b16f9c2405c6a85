WITH levels AS (
    SELECT id, seq, arrived_at, NOT deleted AND stock <= 0 AS is_out
    FROM {{product_log}}
    WHERE id IS NOT NULL AND (deleted OR stock IS NOT NULL)
), turns AS (
    SELECT * FROM levels QUALIFY is_out <> lag(is_out, 1, false) OVER (PARTITION BY id ORDER BY seq)
), periods AS (
    SELECT *, lead(seq) OVER history AS end_seq, lead(arrived_at) OVER history AS ended_at
    FROM turns
    WINDOW history AS (PARTITION BY id ORDER BY seq)
)
SELECT p.id AS product_id, p.seq AS start_seq, p.arrived_at AS started_at, ended_at,
    count(DISTINCT o.id) FILTER (o.op = 'c' AND o.seq >= p.seq AND (end_seq IS NULL OR o.seq < end_seq)) AS orders_taken
FROM periods p
LEFT JOIN {{order_log}} o ON o.product_id = p.id
WHERE is_out
GROUP BY ALL
