SELECT id AS order_id, customer_id, created_at, row_number() OVER history AS order_no,
    (sum(total_amount) OVER history)::DECIMAL(22, 2) AS running_spend,
    (sum(total_amount) OVER history)::DOUBLE / count(total_amount) OVER history AS running_avg,
    (epoch_us(created_at) - epoch_us(lag(created_at) OVER history)) // 1000000 AS seconds_since_previous
FROM {{purchases}}
WINDOW history AS (PARTITION BY customer_id ORDER BY created_at, id)
