SELECT * FROM {{current_orders}} WHERE status <> 'CANCELLED'
