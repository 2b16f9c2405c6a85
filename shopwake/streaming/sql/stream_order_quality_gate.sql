WITH judged AS (
    SELECT seq, id, concat_ws(',',
        CASE WHEN op IS NULL OR op NOT IN ('c', 'u', 'd', 'r') THEN 'bad_op' END,
        CASE WHEN id IS NULL OR order_ref IS NULL OR customer_id IS NULL OR product_id IS NULL OR quantity IS NULL
            OR unit_price IS NULL OR currency IS NULL OR status IS NULL OR channel IS NULL THEN 'null_field' END,
        CASE WHEN status NOT IN ('PLACED', 'CONFIRMED', 'SHIPPED', 'DELIVERED', 'CANCELLED') THEN 'bad_status' END,
        CASE WHEN channel NOT IN ('WEB', 'MOBILE', 'STORE') THEN 'bad_channel' END,
        CASE WHEN length(order_ref) > 36 OR length(currency) > 3 THEN 'too_long' END,
        CASE WHEN quantity IS NOT NULL AND unit_price IS NOT NULL
            AND total_amount IS DISTINCT FROM quantity * unit_price::DECIMAL(22, 2) THEN 'bad_total' END
    ) AS failed_rules
    FROM {{order_log}}
)
SELECT seq, id AS order_id, if(failed_rules = '', 'accepted', 'quarantined') AS verdict, failed_rules FROM judged
