SELECT store_id, date, product_id, sum(quantity)::BIGINT AS total_terjual
FROM (SELECT DISTINCT *, created_at::DATE AS date FROM raw_transactions) SEMI JOIN raw_products USING (product_id)
WHERE date IS NOT NULL AND quantity IS NOT NULL
GROUP BY store_id, date, product_id
QUALIFY row_number() OVER (PARTITION BY store_id, date ORDER BY sum(quantity) DESC, product_id) = 1
