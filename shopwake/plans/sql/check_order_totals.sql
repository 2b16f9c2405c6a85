SELECT seq, id AS order_id, quantity, unit_price, total_amount,
    (quantity * unit_price::DECIMAL(22, 2))::DECIMAL(22, 2) AS expected_amount,
    (total_amount - expected_amount)::DECIMAL(22, 2) AS difference
FROM {{order_log}}
WHERE expected_amount IS NOT NULL AND total_amount IS DISTINCT FROM expected_amount
