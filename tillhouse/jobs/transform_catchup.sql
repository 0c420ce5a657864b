WITH missed AS (
    SELECT logical_date FROM daily_runs
    WHERE job_name = 'ingest' AND run_state = 'success' AND logical_date >= DATE '2025-07-22'
    EXCEPT
    SELECT logical_date FROM daily_runs WHERE job_name = 'transform' AND run_state = 'success'
)
SELECT logical_date, logical_date - 1 AS date, count(f.date) AS fact_rows,
       count(DISTINCT store_id) AS store_count, sum(amount)::DOUBLE AS total_amount
FROM missed LEFT JOIN (${fact}) f ON f.date = logical_date - 1
GROUP BY logical_date
