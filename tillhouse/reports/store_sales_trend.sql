WITH sales AS (SELECT * FROM (${sales}) WHERE store_id IS NOT NULL),
calendar AS (
    SELECT store_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM sales GROUP BY store_id
),
daily AS (
    SELECT store_id, date, coalesce(sum(amount), 0) AS amount
    FROM calendar LEFT JOIN sales USING (store_id, date) GROUP BY ALL
)
SELECT store_id, date, amount::DOUBLE AS revenue,
       (sum(amount) OVER last_week)::DOUBLE / count(*) OVER last_week AS avg_7_days,
       (sum(amount) OVER (PARTITION BY store_id, date_trunc('month', date) ORDER BY date))::DOUBLE AS month_to_date,
       (amount - lag(amount, 7) OVER (PARTITION BY store_id ORDER BY date))::DOUBLE AS week_change
FROM daily
WINDOW last_week AS (PARTITION BY store_id ORDER BY date ROWS 6 PRECEDING)
