-- Each dated transaction row with every row of its product.
SELECT t.*, t.created_at::DATE AS date, p.created_at AS product_created_at,
       p.price::DECIMAL(38, 2) * t.quantity AS amount
FROM raw_transactions t
JOIN raw_products p USING (product_id)
WHERE t.created_at IS NOT NULL
