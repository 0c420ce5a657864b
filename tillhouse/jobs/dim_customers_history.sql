WITH versions AS (
    SELECT *
    FROM raw_customers
    WHERE created_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, created_at ORDER BY name DESC NULLS LAST, email DESC NULLS LAST
    ) = 1
),
edits AS (
    SELECT *
    FROM versions
    QUALIFY [name, email] IS DISTINCT FROM lag([name, email]) OVER (PARTITION BY customer_id ORDER BY created_at)
)
SELECT customer_id, (row_number() OVER in_order)::INT AS version_no, name AS customer_name, email,
       created_at AS valid_from, lead(created_at) OVER in_order AS valid_to,
       lead(created_at) OVER in_order IS NULL AS is_current
FROM edits
WINDOW in_order AS (PARTITION BY customer_id ORDER BY created_at)
