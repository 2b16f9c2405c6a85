SELECT id, email, first_name, last_name, city, country, tier, created_at, updated_at, seq AS last_seq
FROM {{customer_log}}
WHERE id IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY id) AND NOT deleted
