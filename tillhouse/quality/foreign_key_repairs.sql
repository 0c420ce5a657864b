WITH parents AS (
    SELECT DISTINCT left(table_name, -1) || '_id' AS column_name, key_value AS parent
    FROM (${source_rows}) WHERE table_name <> 'transactions'
),
used AS (
    SELECT 'employees' AS table_name, 'store_id' AS column_name, store_id AS missing_id FROM raw_employees
    UNION ALL
    SELECT 'transactions', unnest(['customer_id', 'product_id', 'employee_id', 'store_id']),
           unnest([customer_id, product_id, employee_id, store_id])
    FROM raw_transactions
),
missing AS (
    SELECT u.*, count(*) AS row_count, nullif(lower(trim(missing_id, ' ')), '') AS form
    FROM used u ANTI JOIN parents p ON p.column_name = u.column_name AND parent = missing_id
    WHERE missing_id IS NOT NULL
    GROUP BY ALL
)
SELECT table_name, m.column_name, missing_id, row_count,
       CASE WHEN count(parent) = 0 THEN 'unknown' WHEN count(parent) > 1 THEN 'ambiguous'
            WHEN lower(trim(min(parent), ' ')) = form THEN 'case_or_spaces' ELSE 'cut_short' END AS fault,
       CASE WHEN count(parent) = 1 THEN min(parent) END AS suggested_id,
       CASE WHEN count(parent) = 1 THEN length(form) END AS matched_length
FROM missing m
LEFT JOIN parents p
  ON p.column_name = m.column_name
 AND starts_with(lower(trim(parent, ' ')), form)
GROUP BY table_name, m.column_name, missing_id, row_count, form
