-- Each dated transaction of a known product once, with the price that held at its time.
SELECT t.*, p.price AS unit_price, p.created_at AS price_since, p.price::DECIMAL(38, 2) * t.quantity AS amount
FROM raw_transactions t
LEFT JOIN raw_products p ON p.product_id = t.product_id AND p.price IS NOT NULL AND p.created_at <= t.created_at
WHERE t.created_at IS NOT NULL AND t.product_id IN (SELECT product_id FROM raw_products)
QUALIFY row_number() OVER (PARTITION BY t.transaction_id ORDER BY p.created_at DESC, p.price DESC) = 1
