SELECT DISTINCT customer_id, c.created_at AS account_at, transaction_id, t.created_at AS bought_at, store_id, quantity
FROM raw_customers c JOIN raw_transactions t USING (customer_id)
WHERE t.created_at >= c.created_at AND t.created_at < c.created_at + INTERVAL 24 HOUR
