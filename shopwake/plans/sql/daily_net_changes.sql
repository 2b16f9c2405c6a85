WITH changes AS (
    SELECT *, arrived_at::DATE AS day,
        struct_pack(customer_id, product_id, quantity, total_amount, status, channel) AS state
    FROM {{order_log}}
), ends AS (
    SELECT d.id, d.day, max(c.seq) FILTER (c.day < d.day) AS old_seq, max(c.seq) AS new_seq
    FROM (SELECT DISTINCT id, day FROM changes) d
    JOIN changes c ON c.id = d.id AND c.day <= d.day
    GROUP BY ALL
)
SELECT ends.day AS change_date, ends.id AS order_id,
    CASE WHEN o.seq IS NULL THEN 'insert' WHEN n.seq IS NULL THEN 'delete' ELSE 'update' END AS net_op,
    o.status AS old_status, n.status AS new_status, o.total_amount AS old_amount, n.total_amount AS new_amount
FROM ends
LEFT JOIN changes o ON o.seq = old_seq AND NOT o.deleted
LEFT JOIN changes n ON n.seq = new_seq AND NOT n.deleted
WHERE o.state IS DISTINCT FROM n.state
