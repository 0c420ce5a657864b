WITH unused (table_name, key_value, created_at) AS (
    SELECT 'stores', store_id, created_at FROM raw_stores ANTI JOIN raw_transactions USING (store_id)
    UNION ALL
    SELECT 'employees', employee_id, created_at FROM raw_employees ANTI JOIN raw_transactions USING (employee_id)
    UNION ALL
    SELECT 'customers', customer_id, created_at FROM raw_customers ANTI JOIN raw_transactions USING (customer_id)
    UNION ALL
    SELECT 'products', product_id, created_at FROM raw_products ANTI JOIN raw_transactions USING (product_id)
)
SELECT table_name, key_value, min(created_at) AS first_created_at FROM unused GROUP BY ALL
