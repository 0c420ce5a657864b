WITH points AS (
    SELECT * FROM raw_products
    WHERE created_at IS NOT NULL AND price > 0
    QUALIFY row_number() OVER (PARTITION BY product_id, created_at ORDER BY price DESC, category DESC NULLS LAST) = 1
),
changes AS (
    SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY created_at) AS old_price
    FROM points QUALIFY price <> old_price
),
observed AS (
    SELECT c.category, ln(c.price::DOUBLE / c.old_price::DOUBLE) AS x,
           ln((count(DISTINCT transaction_id) FILTER (t.created_at >= c.created_at) + 1)
              / (count(DISTINCT transaction_id) FILTER (t.created_at < c.created_at) + 1)) AS y
    FROM changes c
    LEFT JOIN raw_transactions t
      ON t.product_id = c.product_id
     AND t.created_at >= c.created_at - INTERVAL 14 DAY AND t.created_at < c.created_at + INTERVAL 14 DAY
    GROUP BY c.product_id, c.created_at, c.category, c.price, c.old_price
)
SELECT category, count(*) AS change_count,
       CASE WHEN max(x) - min(x) > 1e-9 THEN regr_slope(y, x) END AS elasticity,
       CASE WHEN max(x) - min(x) > 1e-9 THEN regr_intercept(y, x) END AS intercept
FROM observed
GROUP BY category
