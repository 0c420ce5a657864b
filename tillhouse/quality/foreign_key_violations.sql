WITH orphans (table_name, column_name, missing_id, created_at) AS (
    SELECT 'employees', 'store_id', store_id, created_at FROM raw_employees ANTI JOIN raw_stores USING (store_id)
    UNION ALL
    SELECT 'transactions', 'store_id', store_id, created_at FROM raw_transactions ANTI JOIN raw_stores USING (store_id)
    UNION ALL
    SELECT 'transactions', 'customer_id', customer_id, created_at
    FROM raw_transactions ANTI JOIN raw_customers USING (customer_id)
    UNION ALL
    SELECT 'transactions', 'product_id', product_id, created_at
    FROM raw_transactions ANTI JOIN raw_products USING (product_id)
    UNION ALL
    SELECT 'transactions', 'employee_id', employee_id, created_at
    FROM raw_transactions ANTI JOIN raw_employees USING (employee_id)
)
SELECT table_name, column_name, missing_id, count(*) AS row_count, min(created_at) AS first_created_at
FROM orphans
WHERE missing_id IS NOT NULL
GROUP BY ALL
