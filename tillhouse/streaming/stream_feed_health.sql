SELECT store_id, date_trunc('hour', arrived_at) AS hour_start, count(*) AS row_count,
       count(*) FILTER (arrived_at > created_at + INTERVAL 24 HOUR) AS stale_rows,
       count(*) FILTER (created_at IS NULL OR product_id IS NULL OR quantity IS NULL) AS incomplete_rows
FROM raw_transactions
GROUP BY ALL
