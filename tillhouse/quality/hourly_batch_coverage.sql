WITH counts AS (
    SELECT table_name, created_at::DATE AS date, hour(created_at) AS clock_hour, count(*) AS n
    FROM (${source_rows}) WHERE table_name IN ('customers', 'transactions') GROUP BY ALL
),
days AS (
    SELECT table_name, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM counts GROUP BY table_name
),
charts AS (
    SELECT table_name, date, coalesce(sum(n), 0)::BIGINT AS row_count, count(n)::INT AS hours_filled,
           string_agg(CASE WHEN n IS NULL THEN '.' ELSE 'x' END, '' ORDER BY clock_hour) AS chart,
           (first(clock_hour ORDER BY n DESC, clock_hour) FILTER (n IS NOT NULL))::INT AS peak_hour
    FROM (SELECT *, unnest(range(24)) AS clock_hour FROM days) LEFT JOIN counts USING (table_name, date, clock_hour)
    GROUP BY table_name, date
)
SELECT table_name, date, row_count, hours_filled,
       list_max([length(gap) FOR gap IN string_split(chart, 'x')])::INT AS longest_gap, peak_hour
FROM charts
