WITH source_rows AS (${source_rows}),
cells AS (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE (key_value))::VARCHAR FROM source_rows)
    ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE cell
),
declared AS (
    SELECT c.table_name[5:] AS table_name, column_name, data_type = 'VARCHAR' AS is_text,
           (SELECT count(*) FROM source_rows s WHERE s.table_name = c.table_name[5:]) AS row_count
    FROM information_schema.columns c
    WHERE c.table_name IN ('raw_stores', 'raw_employees', 'raw_customers', 'raw_products', 'raw_transactions')
)
SELECT table_name, column_name, row_count, row_count - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       CASE WHEN is_text THEN count(*) FILTER (cell = '') END AS empty_count,
       CASE WHEN is_text THEN max(length(cell)) END AS max_length
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, row_count, is_text
