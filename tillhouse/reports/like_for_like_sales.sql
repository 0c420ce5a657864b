WITH days AS (SELECT store_id, date, sum(amount) AS amount FROM (${sales}) WHERE store_id IS NOT NULL GROUP BY ALL)
SELECT date_trunc('week', d.date)::DATE AS week_start, count(*) AS store_days, sum(d.amount)::DOUBLE AS revenue,
       count(e.amount) AS comparable_days,
       coalesce(sum(d.amount) FILTER (e.amount IS NOT NULL), 0)::DOUBLE AS comparable_revenue,
       CASE WHEN sum(e.amount) > 0 THEN sum(d.amount - e.amount)::DOUBLE / sum(e.amount)::DOUBLE END AS growth
FROM days d LEFT JOIN days e ON e.store_id = d.store_id AND e.date = d.date - 7
GROUP BY ALL
