WITH seen AS (
    SELECT customer_id, min(created_at) AS first_seen_at, false AS is_inferred FROM raw_customers GROUP BY customer_id
    UNION ALL
    SELECT customer_id, min(created_at), true
    FROM raw_transactions ANTI JOIN raw_customers USING (customer_id)
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT row_number() OVER (ORDER BY is_inferred, first_seen_at NULLS FIRST, customer_id) AS customer_key, * FROM seen
