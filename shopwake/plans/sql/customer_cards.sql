-- What each customer change leaves for enrichment: empty text for null fields, and nulls after a delete.
SELECT id, seq,
    if(deleted, NULL, coalesce(email, '')) AS customer_email,
    if(deleted, NULL, concat(first_name, ' ', last_name)) AS customer_name,
    if(deleted, NULL, coalesce(city, '')) AS customer_city,
    if(deleted, NULL, coalesce(country, '')) AS customer_country,
    if(deleted, NULL, coalesce(tier, '')) AS customer_tier
FROM {{customer_log}}
