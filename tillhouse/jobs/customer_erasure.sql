WITH erased AS (SELECT DISTINCT customer_id, true AS is_erased FROM erasure_requests),
landed AS (
    SELECT split_part(file_path, '/', 2) AS folder,
           nullif(replace(split_part(record_text, ',', if(folder = 'customers', 1, 2)), '"', ''), '') AS customer_id
    FROM landing_records
    WHERE record_no <> 1 AND regexp_matches(file_path, '^staging/(customers|transactions)/')
),
accounts AS (SELECT * FROM raw_customers ANTI JOIN erased USING (customer_id)),
dimension AS (SELECT DISTINCT customer_id, name FROM accounts),
fact AS (
    SELECT if(is_erased, NULL, customer_id) AS customer_id, date, amount
    FROM (${fact}) LEFT JOIN erased USING (customer_id)
),
stored(place, customer_id, mean) AS (
    SELECT 'landed_' || folder, if(is_erased, NULL, customer_id), NULL::DOUBLE
    FROM landed LEFT JOIN erased USING (customer_id) WHERE is_erased IS NULL OR folder = 'transactions'
    UNION ALL SELECT 'staged_customers', customer_id, NULL FROM accounts
    UNION ALL
    SELECT 'staged_transactions', if(is_erased, NULL, customer_id), NULL
    FROM raw_transactions LEFT JOIN erased USING (customer_id)
    UNION ALL SELECT 'dimension', customer_id, NULL FROM dimension
    UNION ALL SELECT 'fact', customer_id, NULL FROM fact
    UNION ALL
    SELECT 'mart', customer_id, sum(amount)::DOUBLE / count(amount)
    FROM fact LEFT JOIN dimension USING (customer_id) GROUP BY customer_id, name, date
)
SELECT customer_id,
       count(*) FILTER (place = 'landed_customers') AS landed_customers,
       count(*) FILTER (place = 'landed_transactions') AS landed_transactions,
       count(*) FILTER (place = 'staged_customers') AS staged_customers,
       count(*) FILTER (place = 'staged_transactions') AS staged_transactions,
       count(*) FILTER (place = 'dimension') AS dimension_rows, count(*) FILTER (place = 'fact') AS fact_rows,
       count(*) FILTER (place = 'mart') AS mart_rows, sum(mean) AS mart_total
FROM stored
GROUP BY customer_id
