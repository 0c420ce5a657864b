WITH sales AS (${sales}),
names AS (
    SELECT store_id, first(store_name ORDER BY created_at DESC NULLS LAST, store_name DESC NULLS LAST) AS store_name
    FROM raw_stores GROUP BY store_id
)
SELECT store_id, date, store_name, sum(amount)::DOUBLE AS revenue, count(*) AS sale_count,
       sum(amount)::DOUBLE / count(*) AS avg_amount, count(DISTINCT customer_id) AS customer_count,
       first(product_id ORDER BY units DESC, product_id) AS top_product_id, max(units)::BIGINT AS top_product_units
FROM (SELECT *, sum(quantity) OVER (PARTITION BY store_id, date, product_id) AS units FROM sales)
LEFT JOIN names USING (store_id)
GROUP BY store_id, date, store_name
