WITH homes AS (
    SELECT employee_id, first(store_id ORDER BY created_at DESC NULLS LAST, store_id DESC NULLS LAST) AS home_store_id
    FROM raw_employees GROUP BY employee_id
)
SELECT employee_id, month_start, home_store_id, count(*) AS sale_count, sum(amount)::DOUBLE AS revenue,
       count(*) FILTER (store_id <> home_store_id) AS away_count,
       (rank() OVER (PARTITION BY home_store_id, month_start ORDER BY sum(amount) DESC))::INT AS home_rank
FROM (${sales}) JOIN homes USING (employee_id)
GROUP BY employee_id, month_start, home_store_id
