WITH dormant AS (
    SELECT customer_id, true AS is_dormant
    FROM (${source_rows})
    GROUP BY customer_id
    HAVING max(created_at) < (${last_logical_date}) - 60 AND count(created_at) FILTER (table_name = 'customers') > 0
)
SELECT customer_id, if(is_dormant, NULL, name) AS name, if(is_dormant, NULL, email) AS email,
       created_at, created_at::DATE AS created_date
FROM raw_customers LEFT JOIN dormant USING (customer_id)
