WITH points AS (
    SELECT product_id, created_at, max(price) AS price
    FROM raw_products WHERE created_at IS NOT NULL AND price IS NOT NULL GROUP BY ALL
),
compared AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY created_at) AS previous_price FROM points)
SELECT product_id, (row_number() OVER in_order)::INT AS version_no, price, previous_price, created_at AS valid_from,
       lead(created_at) OVER in_order AS valid_to, lead(created_at) OVER in_order IS NULL AS is_current
FROM compared
WHERE price IS DISTINCT FROM previous_price
WINDOW in_order AS (PARTITION BY product_id ORDER BY created_at)
