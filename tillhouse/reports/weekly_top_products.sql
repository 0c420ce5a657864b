WITH units AS (
    SELECT store_id, date_trunc('week', created_at)::DATE AS week_start, product_id, sum(quantity)::BIGINT AS units
    FROM (SELECT DISTINCT * FROM raw_transactions) SEMI JOIN raw_products USING (product_id)
    WHERE created_at IS NOT NULL AND store_id IS NOT NULL AND quantity IS NOT NULL
    GROUP BY ALL
),
placed AS (
    SELECT *, (row_number() OVER (PARTITION BY store_id, week_start ORDER BY units DESC, product_id))::INT AS place
    FROM units
)
SELECT w.store_id, w.week_start, w.place, w.product_id, w.units, earlier.place AS previous_place
FROM placed w
LEFT JOIN placed earlier
  ON earlier.store_id = w.store_id AND earlier.product_id = w.product_id AND earlier.week_start = w.week_start - 7
WHERE w.place <= 5
