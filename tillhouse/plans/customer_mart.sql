-- The average amount per customer, name and day.
SELECT customer_id, customer_name, date, sum(amount)::DOUBLE / count(amount) AS avg_pembelian
FROM (${fact})
LEFT JOIN (SELECT DISTINCT customer_id, name AS customer_name FROM raw_customers) USING (customer_id)
GROUP BY ALL
