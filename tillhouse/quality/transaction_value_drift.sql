WITH listed AS (
    SELECT date_trunc('week', created_at)::DATE AS week_start,
           unnest(['store_id', 'quantity', 'payment_method', 'hour']) AS column_name,
           unnest([store_id, quantity::VARCHAR, payment_method, hour(created_at)::VARCHAR]) AS value
    FROM raw_transactions WHERE created_at IS NOT NULL
),
counts AS (SELECT *, count(*) AS n FROM listed GROUP BY ALL),
shares AS (SELECT *, n / sum(n) OVER (PARTITION BY column_name, week_start) AS share FROM counts)
SELECT s.column_name, s.week_start, sum(s.n)::BIGINT AS row_count, count(*) - count(b.n) AS new_values,
       sum(greatest(s.share - coalesce(b.share, 0), 0)) AS distance
FROM shares s
LEFT JOIN shares b
  ON b.column_name = s.column_name AND b.week_start = s.week_start - 7 AND b.value IS NOT DISTINCT FROM s.value
WHERE s.week_start - 7 IN (SELECT week_start FROM shares)
GROUP BY ALL
