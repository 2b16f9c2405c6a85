WITH RECURSIVE steps AS (
    SELECT lag(product_id) OVER (PARTITION BY customer_id ORDER BY created_at, id) AS source, product_id AS target
    FROM {{purchases}}
    WHERE product_id IS NOT NULL
), edges AS (
    SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM steps
    WHERE source <> target
    GROUP BY source, target
), nodes AS (
    SELECT target AS product_id, count(*) OVER () AS n, target NOT IN (SELECT source FROM edges) AS dangling
    FROM steps
    GROUP BY target
), scores (iteration, product_id, n, dangling, score) AS (
    SELECT 0, product_id, n, dangling, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, product_id, n, dangling,
        0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(dangling, score, 0)) OVER () / n)
    FROM scores
    LEFT JOIN (
        SELECT target, sum(score * share) AS inflow FROM scores JOIN edges ON source = product_id GROUP BY target
    ) ON target = product_id
    WHERE iteration < 15
)
SELECT product_id, score FROM scores WHERE iteration = 15
