WITH runs AS (
    SELECT logical_date - 1 AS date, max(started_at) AS last_run_at
    FROM daily_runs WHERE job_name = 'ingest' AND run_state = 'success' GROUP BY ALL
)
SELECT date, last_run_at, count(*) AS transaction_count,
       count(*) FILTER ((arrived_at <= last_run_at) IS NOT TRUE) AS missed_count,
       coalesce(sum(quantity) FILTER ((arrived_at <= last_run_at) IS NOT TRUE), 0)::BIGINT AS missed_units,
       max(arrived_at) AS complete_at
FROM (SELECT DISTINCT *, created_at::DATE AS date FROM raw_transactions WHERE created_at IS NOT NULL)
LEFT JOIN runs USING (date)
GROUP BY date, last_run_at
