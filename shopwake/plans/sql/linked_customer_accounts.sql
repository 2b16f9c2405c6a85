WITH RECURSIVE holders AS (
    SELECT DISTINCT id,
        nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS email
    FROM customer_changes
    WHERE id IS NOT NULL
), reachable (id, other) AS (
    SELECT id, id FROM holders
    UNION
    SELECT reachable.id, b.id FROM reachable JOIN holders a ON a.id = other JOIN holders b ON b.email = a.email
)
SELECT id AS customer_id, min(other) AS identity_id, count(*) AS identity_size FROM reachable GROUP BY id
