SELECT o.*, coalesce(p.category, 'UNKNOWN') AS category
FROM {{live_orders}} o
LEFT JOIN {{current_products}} p ON p.id = o.product_id
