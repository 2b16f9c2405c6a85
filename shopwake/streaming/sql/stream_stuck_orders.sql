WITH changes AS {{order_log}}, open_orders AS (
    SELECT o.id, o.customer_id, o.status,
        max(c.seq) FILTER (c.deleted OR c.status IS DISTINCT FROM o.status) AS break_seq
    FROM {{current_orders}} o JOIN changes c ON c.id = o.id
    WHERE o.status IN ('PLACED', 'CONFIRMED', 'SHIPPED')
    GROUP BY ALL
), waits AS (
    SELECT o.id AS order_id, o.customer_id, o.status, arg_min(c.arrived_at, c.seq) AS waiting_since
    FROM open_orders o JOIN changes c ON c.id = o.id
    WHERE break_seq IS NULL OR c.seq > break_seq
    GROUP BY ALL
), timed AS (
    SELECT *, (SELECT epoch_us(max(arrived_at)) FROM changes) - epoch_us(waiting_since) AS waited_us FROM waits
)
SELECT * EXCLUDE (waited_us), waited_us // 3600000000 AS waiting_hours FROM timed WHERE waited_us > 72 * 3600000000
