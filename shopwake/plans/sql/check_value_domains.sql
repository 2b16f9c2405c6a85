WITH rules (column_name, allowed, max_length) AS (VALUES
    ('tier', ['STANDARD', 'SILVER', 'GOLD', 'PLATINUM'], NULL),
    ('category', ['ELECTRONICS', 'GROCERY', 'FASHION', 'HOME', 'TRAVEL', 'OTHER'], NULL),
    ('status', ['PLACED', 'CONFIRMED', 'SHIPPED', 'DELIVERED', 'CANCELLED'], NULL),
    ('channel', ['WEB', 'MOBILE', 'STORE'], NULL),
    ('email', NULL, 255), ('name', NULL, 255), ('first_name', NULL, 100), ('last_name', NULL, 100),
    ('city', NULL, 100), ('country', NULL, 100), ('sku', NULL, 50), ('order_ref', NULL, 36), ('currency', NULL, 3)
), cells AS (
    UNPIVOT {{all_logs}}
    ON tier, category, status, channel, email, name, first_name, last_name, city, country, sku, order_ref, currency
    INTO NAME column_name VALUE bad_value
)
SELECT source_table, column_name, bad_value, if(allowed IS NULL, 'length', 'enum') AS rule_name,
    count(*) AS row_count, min(seq) AS first_seq
FROM cells JOIN rules USING (column_name)
WHERE NOT list_contains(allowed, bad_value) OR length(bad_value) > max_length
GROUP BY ALL
