SELECT * FROM {{order_log}}
WHERE id IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY id) AND NOT deleted
