SELECT * FROM {{enriched_orders_job}} WHERE customer_tier = 'GOLD'
