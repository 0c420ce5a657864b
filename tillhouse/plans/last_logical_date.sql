-- The logical date of the newest successful ingest, or else the very first.
SELECT coalesce(max(logical_date), DATE '2025-07-22')
FROM daily_runs
WHERE job_name = 'ingest' AND run_state = 'success'
