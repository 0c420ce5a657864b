WITH RECURSIVE held AS (${visit_products}),
subsets (visit, product_ids) AS (
    SELECT visit, [product_id] FROM held
    UNION ALL
    SELECT visit, list_append(product_ids, product_id)
    FROM subsets JOIN held USING (visit)
    WHERE len(product_ids) < 4 AND product_id > product_ids[-1]
),
total AS (SELECT count(DISTINCT visit) FROM held)
SELECT product_ids, len(product_ids)::INT AS set_size, count(*) AS visit_count, count(*) / (FROM total) AS support
FROM subsets
WHERE len(product_ids) > 1
GROUP BY product_ids
HAVING count(*) >= 3 AND count(*) * 20000 >= (FROM total)
