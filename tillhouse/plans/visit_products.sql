-- The distinct products of each visit.
SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, store_id, created_at) AS visit, product_id
FROM raw_transactions
WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND created_at IS NOT NULL AND product_id IS NOT NULL
