WITH fact AS (${fact}),
staged AS (
    SELECT created_at::DATE AS date, count(*) AS staged_rows,
           count(*) FILTER ((product_id IN (SELECT product_id FROM raw_products)) IS NOT TRUE) AS dropped_rows
    FROM raw_transactions WHERE created_at IS NOT NULL GROUP BY 1
),
facts AS (SELECT date, count(*) AS n, sum(amount) AS amount FROM fact GROUP BY date),
marts AS (
    SELECT date, count(*) AS n, sum(amount) AS amount
    FROM fact LEFT JOIN (SELECT DISTINCT store_id, store_name FROM raw_stores) USING (store_id)
    GROUP BY date
)
SELECT date, staged_rows, dropped_rows, coalesce(f.n, 0) - (staged_rows - dropped_rows) AS extra_rows,
       coalesce(f.n, 0) AS fact_rows, coalesce(m.n, 0) AS mart_rows,
       coalesce(f.amount, 0)::DOUBLE AS fact_amount, coalesce(m.amount, 0)::DOUBLE AS mart_amount
FROM staged LEFT JOIN facts f USING (date) LEFT JOIN marts m USING (date)
