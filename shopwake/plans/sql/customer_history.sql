WITH changes AS (
    SELECT *, [email, first_name, last_name, city, country, tier] AS attributes
    FROM {{customer_log}}
    WHERE id IS NOT NULL
), boundaries AS (
    SELECT * FROM changes
    WINDOW history AS (PARTITION BY id ORDER BY seq)
    QUALIFY deleted OR lag(deleted, 1, true) OVER history OR attributes IS DISTINCT FROM lag(attributes) OVER history
), periods AS (
    SELECT *, lead(arrived_at) OVER (PARTITION BY id ORDER BY seq) AS valid_to FROM boundaries
)
SELECT id AS customer_id, (row_number() OVER (PARTITION BY id ORDER BY seq))::INTEGER AS version_no,
    email, first_name, last_name, city, country, tier, arrived_at AS valid_from, valid_to,
    valid_to IS NULL AS is_current
FROM periods
WHERE NOT deleted
