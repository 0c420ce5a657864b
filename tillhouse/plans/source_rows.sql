-- The rows of all five source tables, each with its table and primary key.
SELECT 'stores' AS table_name, store_id AS key_value, * FROM raw_stores
UNION ALL BY NAME SELECT 'employees' AS table_name, employee_id AS key_value, * FROM raw_employees
UNION ALL BY NAME SELECT 'customers' AS table_name, customer_id AS key_value, * FROM raw_customers
UNION ALL BY NAME SELECT 'products' AS table_name, product_id AS key_value, * FROM raw_products
UNION ALL BY NAME SELECT 'transactions' AS table_name, transaction_id AS key_value, * FROM raw_transactions
