SELECT table_name, created_at::DATE AS created_date, count(*) AS row_count, count(DISTINCT key_value) AS id_count,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM (${source_rows})
WHERE created_at >= DATE '2025-07-21'
GROUP BY ALL
