SELECT DISTINCT * EXCLUDE (arrived_at), created_at::DATE AS created_date
FROM raw_transactions
WHERE created_at IS NOT NULL
