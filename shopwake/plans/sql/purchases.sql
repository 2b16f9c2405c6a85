SELECT * FROM {{live_orders}} WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
