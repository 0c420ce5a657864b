WITH windowed AS (
    SELECT store_id, quantity, date_trunc('hour', created_at) - to_hours(unnest([0, 1, 2])) AS window_start
    FROM (SELECT DISTINCT * FROM raw_transactions)
    WHERE arrived_at <= created_at + INTERVAL 24 HOUR
)
SELECT store_id, window_start, window_start + INTERVAL 3 HOUR AS window_end, count(*) AS transaction_count,
       coalesce(sum(quantity), 0)::BIGINT AS units
FROM windowed
GROUP BY store_id, window_start
