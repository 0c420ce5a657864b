SELECT customer_id, name AS customer_name, email,
       min(created_at) OVER (PARTITION BY customer_id) AS first_created_at, created_at AS updated_at
FROM raw_customers
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY created_at DESC NULLS LAST, name DESC NULLS LAST, email DESC NULLS LAST
) = 1
