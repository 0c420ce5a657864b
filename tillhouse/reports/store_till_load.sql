WITH hours AS (
    SELECT store_id, date_trunc('hour', created_at) AS hour_start, count(*) AS visits,
           count(DISTINCT employee_id) AS cashiers
    FROM (SELECT DISTINCT store_id, employee_id, customer_id, created_at FROM raw_transactions)
    WHERE store_id IS NOT NULL AND employee_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
)
SELECT store_id, isodow(hour_start)::INT AS weekday, hour(hour_start)::INT AS hour, count(*) AS days,
       avg(visits) AS avg_visits, max(visits) AS peak_visits, sum(visits) / sum(cashiers) AS visits_per_cashier
FROM hours
GROUP BY ALL
