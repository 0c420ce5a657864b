SELECT transaction_id, lag(transaction_id) OVER in_order AS previous_id, customer_id, created_at,
       epoch_us(created_at) - lag(epoch_us(created_at)) OVER in_order AS gap_microseconds
FROM (SELECT DISTINCT * FROM raw_transactions)
WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
  AND created_at IS NOT NULL
WINDOW in_order AS (PARTITION BY customer_id, store_id, product_id, quantity ORDER BY created_at, transaction_id)
QUALIFY gap_microseconds <= 60000000
