WITH versions AS (SELECT *, count(*) AS copies FROM (${source_rows}) GROUP BY ALL)
SELECT table_name, created_at::DATE AS created_date, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
       max(copies) > 1 AS rewritten
FROM versions
GROUP BY ALL
