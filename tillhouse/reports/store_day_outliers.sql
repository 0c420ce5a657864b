WITH dated AS (SELECT *, created_at::DATE AS date FROM raw_transactions WHERE store_id IS NOT NULL),
calendar AS (
    SELECT store_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM dated GROUP BY store_id
),
daily AS (
    SELECT store_id, date, count(DISTINCT transaction_id) AS transaction_count
    FROM calendar LEFT JOIN dated USING (store_id, date) GROUP BY ALL
),
usual AS (SELECT *, median(transaction_count) OVER (PARTITION BY store_id, isodow(date)) AS usual_count FROM daily),
spreads AS (
    SELECT *, median(abs(transaction_count - usual_count)) OVER (PARTITION BY store_id, isodow(date)) AS spread
    FROM usual
)
SELECT *, (transaction_count - usual_count) / greatest(spread, 1) AS score FROM spreads WHERE abs(score) > 4
