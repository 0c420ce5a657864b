WITH versions AS (SELECT *, count(*) AS copies FROM (${source_rows}) GROUP BY ALL)
SELECT table_name, key_value, sum(copies)::BIGINT AS row_count, count(*) AS version_count
FROM versions
GROUP BY table_name, key_value
HAVING sum(copies) > 1
