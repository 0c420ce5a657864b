SELECT transaction_id, customer_id, store_id, product_id, quantity, unit_price, price_since,
       amount::DOUBLE AS total_amount, created_at
FROM (${sales_at_their_price})
