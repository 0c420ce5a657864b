WITH dated AS (SELECT table_name, created_at::DATE AS process_date, 1 AS one FROM (${source_rows})),
days AS (
    SELECT unnest(generate_series(DATE '2025-07-21', max(process_date), INTERVAL 1 DAY))::DATE AS process_date
    FROM dated
),
calendar AS (
    SELECT unnest(['stores', 'employees', 'customers', 'products', 'transactions']) AS table_name, process_date
    FROM days
)
SELECT table_name, process_date + 1 AS logical_date, process_date, count(one) AS row_count, count(one) > 0 AS has_data,
       CASE WHEN count(one) > 0 THEN 'staging/' || table_name || '/created_date=' || process_date END AS landing_folder
FROM calendar LEFT JOIN dated USING (table_name, process_date)
GROUP BY table_name, process_date
