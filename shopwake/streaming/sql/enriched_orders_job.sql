SELECT * EXCLUDE (seq) FROM {{order_documents}} QUALIFY seq = max(seq) OVER (PARTITION BY order_id)
