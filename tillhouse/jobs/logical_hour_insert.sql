WITH offered AS (
    SELECT *, date_trunc('hour', created_at) AS hour FROM (${source_rows}) WHERE created_at >= DATE '2025-07-21'
),
roots AS (
    SELECT DISTINCT ON (table_name, key_value) * FROM offered
    ORDER BY hour, store_name, name, email, product_name, category, price, stock, created_at
),
customers AS (SELECT * FROM roots WHERE table_name = 'customers'),
stores AS (SELECT * FROM roots WHERE table_name = 'stores' QUALIFY rank() OVER (ORDER BY hour) = 1),
products AS (SELECT * FROM roots WHERE table_name = 'products' QUALIFY rank() OVER (ORDER BY hour) <= 30),
new_employees AS (
    SELECT DISTINCT ON (e.key_value) e.* FROM offered e LEFT JOIN stores s ON s.store_id = e.store_id
    WHERE e.table_name = 'employees' AND (e.store_id IS NULL OR s.hour <= e.hour)
    ORDER BY e.hour, e.employee_name, e.store_id, e.created_at
),
employees AS (SELECT * FROM new_employees QUALIFY rank() OVER (ORDER BY hour) = 1),
transactions AS (
    SELECT DISTINCT t.*
    FROM offered t
    LEFT JOIN stores s ON s.store_id = t.store_id
    LEFT JOIN customers c ON c.customer_id = t.customer_id
    LEFT JOIN products p ON p.product_id = t.product_id
    LEFT JOIN employees e ON e.employee_id = t.employee_id
    WHERE t.table_name = 'transactions'
      AND (t.store_id IS NULL OR s.hour <= t.hour) AND (t.customer_id IS NULL OR c.hour <= t.hour)
      AND (t.product_id IS NULL OR p.hour <= t.hour) AND (t.employee_id IS NULL OR e.hour <= t.hour)
)
SELECT table_name, key_value AS row_id, store_id, store_name, employee_id, employee_name, customer_id, name, email,
       product_id, product_name, category, price, stock, transaction_id, quantity, payment_method, hour AS created_at
FROM (FROM stores UNION ALL FROM employees UNION ALL FROM customers UNION ALL FROM products UNION ALL FROM transactions)
