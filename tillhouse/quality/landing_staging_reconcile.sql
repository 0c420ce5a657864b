WITH sides AS (
    SELECT 'landed' AS side, * FROM (${landed_transactions}) WHERE problem IS NULL AND transaction_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 'staged' AS side, * FROM raw_transactions
),
shared_days AS (SELECT created_at::DATE FROM sides GROUP BY 1 HAVING count(DISTINCT side) = 2),
compared AS (
    SELECT transaction_id, count(*) FILTER (side = 'landed') AS landed_rows,
           count(*) FILTER (side = 'staged') AS staged_rows,
           count(DISTINCT [nullif(customer_id, ''), nullif(product_id, ''), nullif(employee_id, ''),
                           nullif(store_id, ''), quantity::VARCHAR, nullif(payment_method, ''),
                           created_at::VARCHAR]) AS versions
    FROM sides
    WHERE created_at::DATE IN (FROM shared_days)
    GROUP BY transaction_id
)
SELECT transaction_id,
       CASE WHEN staged_rows = 0 THEN 'not_staged' WHEN landed_rows = 0 THEN 'not_landed' ELSE 'differs' END AS finding,
       landed_rows, staged_rows
FROM compared
WHERE staged_rows = 0 OR landed_rows = 0 OR versions > 1
