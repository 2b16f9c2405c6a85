-- A document for every order message but the deletes, with the seq of that message.
WITH joined AS (
    SELECT o.*, c.seq IS NOT NULL AND c.op IS DISTINCT FROM 'd' AS known,
        email, first_name, last_name, city, country, tier
    FROM {{decode_order_topic}} o
    ASOF LEFT JOIN {{decode_customer_topic}} c ON c.id = o.customer_id AND c.seq <= o.seq
    WHERE o.op IS DISTINCT FROM 'd'
)
SELECT seq, coalesce(id, 0) AS order_id, coalesce(order_ref, '') AS order_ref, coalesce(product_id, 0) AS product_id,
    coalesce(quantity, 0) AS quantity, coalesce(total_amount, 0)::DOUBLE AS total_amount,
    coalesce(currency, 'AED') AS currency, coalesce(status, '') AS status, coalesce(channel, '') AS channel,
    arrived_at AS event_time,
    if(known, coalesce(email, ''), NULL) AS customer_email,
    if(known, concat(first_name, ' ', last_name), NULL) AS customer_name,
    if(known, coalesce(city, ''), NULL) AS customer_city,
    if(known, coalesce(country, ''), NULL) AS customer_country,
    if(known, coalesce(tier, ''), NULL) AS customer_tier
FROM joined
