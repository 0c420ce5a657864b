SELECT customer_id, name, email, created_at, created_at::DATE AS created_date
FROM raw_customers
WHERE created_at IS NOT NULL
