WITH prices AS (
    SELECT product_id, price::DECIMAL(38, 2) AS price, created_at::DATE AS staged_on
    FROM raw_products WHERE created_at >= DATE '2025-07-21'
),
dated AS (
    SELECT t.*, created_at::DATE AS date, CASE WHEN first_day IS NOT NULL THEN greatest(date, first_day) END AS added_on
    FROM raw_transactions t
    LEFT JOIN (SELECT product_id, min(staged_on) AS first_day FROM prices GROUP BY ALL) USING (product_id)
    WHERE created_at >= DATE '2025-07-21' AND t.product_id IS NOT NULL
)
SELECT transaction_id, t.product_id, date, added_on, count(staged_on) AS fact_rows,
       sum(price * quantity)::DOUBLE AS total_amount
FROM dated t LEFT JOIN prices p ON p.product_id = t.product_id AND staged_on <= added_on
GROUP BY ALL
