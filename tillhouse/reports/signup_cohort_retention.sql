WITH members AS (
    SELECT customer_id, date_trunc('week', min(created_at))::DATE AS cohort_week FROM raw_customers GROUP BY 1
),
active AS (
    SELECT DISTINCT customer_id, date_trunc('week', created_at)::DATE AS week_start, 1 AS one FROM raw_transactions
),
calendar AS (
    SELECT *,
           unnest(generate_series(cohort_week, (SELECT max(week_start) FROM active), INTERVAL 7 DAY))::DATE
               AS week_start
    FROM members
)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INT AS week_no, count(*) AS cohort_size,
       count(one) AS active_customers, count(one) / count(*) AS retention
FROM calendar LEFT JOIN active USING (customer_id, week_start)
GROUP BY cohort_week, week_start
