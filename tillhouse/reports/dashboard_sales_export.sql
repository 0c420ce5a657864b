WITH stores AS (
    SELECT store_id, first(store_name ORDER BY created_at DESC NULLS LAST, store_name DESC NULLS LAST) AS store_name
    FROM raw_stores GROUP BY store_id
),
employees AS (
    SELECT employee_id,
           first(employee_name ORDER BY created_at DESC NULLS LAST, employee_name DESC NULLS LAST) AS employee_name
    FROM raw_employees GROUP BY employee_id
),
customers AS (
    SELECT customer_id, first(name ORDER BY created_at DESC NULLS LAST, name DESC NULLS LAST) AS customer_name
    FROM raw_customers GROUP BY customer_id
)
SELECT transaction_id, date, store_id, store_name, employee_id, employee_name, customer_id, customer_name,
       product_id, product_name, category, payment_method, quantity, price, amount::DOUBLE AS total_amount
FROM (${sales})
LEFT JOIN stores USING (store_id)
LEFT JOIN employees USING (employee_id)
LEFT JOIN customers USING (customer_id)
