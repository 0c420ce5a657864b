SELECT transaction_id, created_at::DATE AS created_date, count(*) AS copies, min(started_at) AS first_staged_at
FROM raw_transactions
JOIN daily_runs ON created_at::DATE = logical_date - 1 AND arrived_at <= started_at
WHERE job_name = 'ingest' AND run_state = 'success'
GROUP BY ALL
