WITH cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM (${source_rows}))
    ON COLUMNS(* EXCLUDE (table_name, key_value)) INTO NAME column_name VALUE cell
),
judged AS (
    SELECT *, CASE
        WHEN column_name IN ('transaction_id', 'customer_id', 'employee_id')
             AND NOT regexp_full_match(cell, '[0-9a-fA-F]{8}-([0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}') THEN 'uuid'
        WHEN column_name IN ('store_name', 'employee_name', 'name', 'email', 'product_name', 'category')
             AND length(cell) > 100 THEN 'length'
        WHEN column_name = 'payment_method' AND length(cell) > 50 THEN 'length'
        WHEN column_name IN ('stock', 'quantity') AND TRY_CAST(cell AS INTEGER) IS NULL THEN 'range'
    END AS rule_name
    FROM cells
)
SELECT table_name, key_value, column_name, rule_name, count(*) AS row_count
FROM judged
WHERE rule_name IS NOT NULL
GROUP BY ALL
