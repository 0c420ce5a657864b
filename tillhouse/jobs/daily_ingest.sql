SELECT table_name, created_at::DATE AS created_date, store_id, store_name, employee_id, employee_name,
       customer_id, name, email, product_id, product_name, category, price, stock,
       transaction_id, quantity, payment_method, created_at
FROM (${source_rows})
WHERE created_at::DATE BETWEEN DATE '2025-07-20' AND DATE '2025-07-22'
