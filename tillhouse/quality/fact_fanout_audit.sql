WITH restaged AS (
    SELECT product_id, count(*) AS product_rows, count(DISTINCT price) AS price_count
    FROM raw_products GROUP BY product_id HAVING count(*) > 1
),
published AS (SELECT product_id, count(*) AS fact_rows, coalesce(sum(amount), 0) AS amount FROM (${fact}) GROUP BY 1),
single AS (SELECT product_id, sum(amount) AS amount FROM (${sales}) GROUP BY 1)
SELECT product_id, product_rows, price_count, fact_rows, p.amount::DOUBLE AS published_amount,
       coalesce(s.amount, 0)::DOUBLE AS single_amount, (p.amount - coalesce(s.amount, 0))::DOUBLE AS excess_amount
FROM restaged JOIN published p USING (product_id) LEFT JOIN single s USING (product_id)
