SELECT transaction_id, customer_id, store_id, product_id, quantity, amount::DOUBLE AS total_amount, created_at
FROM (${fact})
