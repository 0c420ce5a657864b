-- Each transaction with a time, a quantity and a current price, once.
SELECT t.*, t.created_at::DATE AS date, date_trunc('month', t.created_at)::DATE AS month_start,
       p.product_name, p.category, p.price, p.price::DECIMAL(38, 2) * t.quantity AS amount
FROM (SELECT DISTINCT * FROM raw_transactions) t
JOIN (${current_products}) p USING (product_id)
WHERE t.created_at IS NOT NULL AND t.quantity IS NOT NULL AND p.price IS NOT NULL
