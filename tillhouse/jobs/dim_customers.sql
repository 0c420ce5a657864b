SELECT DISTINCT customer_id, name AS customer_name FROM raw_customers
