WITH earned AS (SELECT product_id, sum(amount) AS earned FROM (${sales}) GROUP BY product_id HAVING sum(amount) > 0),
ranked AS (
    SELECT *, row_number() OVER in_order AS place, sum(e.earned) OVER in_order AS so_far, sum(e.earned) OVER () AS total
    FROM earned e
    WINDOW in_order AS (ORDER BY e.earned DESC, product_id)
)
SELECT product_id, earned::DOUBLE AS revenue, place, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - earned) * 100 < total * 80 THEN 'A'
            WHEN (so_far - earned) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
