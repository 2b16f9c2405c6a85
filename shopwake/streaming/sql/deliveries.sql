-- Every delivered row of the three logs, copies included, with its lag.
SELECT source_table, timezone('UTC', arrived_at) AS arrived_at, __op AS op,
    floor(epoch_us(arrived_at) / 1000)::BIGINT - __source_ts_ms AS lag_ms
FROM (
    SELECT 'orders' AS source_table, * FROM order_changes
    UNION ALL BY NAME SELECT 'customers' AS source_table, * FROM customer_changes
    UNION ALL BY NAME SELECT 'products' AS source_table, * FROM product_changes)
