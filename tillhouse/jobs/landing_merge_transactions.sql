SELECT DISTINCT * EXCLUDE (arrived_at), false AS inserted FROM raw_transactions
UNION ALL
SELECT * EXCLUDE (record_id, file_path, record_no, problem), true
FROM (${landed_transactions})
WHERE problem IS NULL AND transaction_id IS NOT NULL
  AND transaction_id NOT IN (SELECT transaction_id FROM raw_transactions)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY record_id) = 1
