WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('week', created_at)::DATE AS week_start, true AS buys
    FROM raw_transactions WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
),
earlier AS (SELECT customer_id, week_start + 7 AS week_start, true AS bought FROM active),
firsts AS (SELECT customer_id, min(week_start) AS first_week FROM active GROUP BY customer_id)
SELECT week_start, count(*) FILTER (week_start = first_week) AS new_customers,
       count(*) FILTER (buys AND bought) AS retained_customers,
       count(*) FILTER (bought IS NULL AND week_start > first_week) AS reactivated_customers,
       count(*) FILTER (buys IS NULL) AS lapsed_customers
FROM active FULL JOIN earlier USING (customer_id, week_start) JOIN firsts USING (customer_id)
WHERE week_start <= (SELECT max(created_at) FROM raw_transactions)
GROUP BY week_start
