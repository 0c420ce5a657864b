WITH held AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS visits FROM (${visit_products}))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_visits,
       a.visits AS visits_a, b.visits AS visits_b, count(*) / a.visits AS confidence,
       count(*) / a.visits * (SELECT count(DISTINCT visit) FROM held) / b.visits AS lift
FROM held a JOIN held b ON a.visit = b.visit AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.visits, b.visits
HAVING count(*) >= 3
