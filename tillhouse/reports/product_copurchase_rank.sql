WITH RECURSIVE held AS (${visit_products}),
links AS (
    SELECT a.product_id, b.product_id AS neighbour, count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS share
    FROM held a JOIN held b ON a.visit = b.visit AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id
),
nodes AS (SELECT product_id, count(*) AS neighbour_count, count(*) OVER () AS n FROM links GROUP BY product_id),
scores (iteration, product_id, n, score) AS (
    SELECT 0, product_id, n, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, neighbour, n, 0.15::DOUBLE / n + 0.85 * sum(score * share)
    FROM scores JOIN links USING (product_id)
    WHERE iteration < 20
    GROUP BY iteration, neighbour, n
)
SELECT product_id, neighbour_count, score FROM nodes JOIN scores USING (product_id) WHERE iteration = 20
