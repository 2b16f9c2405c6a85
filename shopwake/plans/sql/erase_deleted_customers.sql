WITH marked AS (
    SELECT *, id IS NOT NULL AND arg_max(deleted, seq) OVER (PARTITION BY id) AS erased FROM {{customer_log}}
)
SELECT seq, id, op, if(erased, NULL, email) AS email, if(erased, NULL, first_name) AS first_name,
    if(erased, NULL, last_name) AS last_name, if(erased, NULL, city) AS city, country, tier, erased
FROM marked
