WITH waits AS (
    SELECT created_at::DATE AS date, greatest(arrived_at::DATE - created_at::DATE, 0)::INT AS wait_days,
           count(DISTINCT transaction_id) AS arrivals
    FROM raw_transactions WHERE created_at IS NOT NULL GROUP BY ALL
)
SELECT *, sum(arrivals) OVER (whole_day ORDER BY wait_days) / sum(arrivals) OVER whole_day AS arrived_share
FROM waits
WINDOW whole_day AS (PARTITION BY date)
