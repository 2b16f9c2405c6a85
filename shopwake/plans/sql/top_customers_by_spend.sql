SELECT (row_number() OVER (ORDER BY total_spend DESC NULLS LAST, customer_id))::INTEGER AS spend_rank, *
FROM {{customer_360_job}}
QUALIFY spend_rank <= 10
