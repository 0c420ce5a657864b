WITH counts AS (
    SELECT product_id, stock, created_at AS counted_at
    FROM (${current_products}) WHERE stock IS NOT NULL AND created_at IS NOT NULL
),
movements AS (
    SELECT c.*, t.quantity, t.created_at,
           sum(t.quantity) OVER (PARTITION BY c.product_id ORDER BY t.created_at) AS so_far
    FROM counts c
    LEFT JOIN (SELECT DISTINCT * FROM raw_transactions WHERE quantity IS NOT NULL) t
      ON t.product_id = c.product_id AND t.created_at >= c.counted_at
)
SELECT product_id, stock, counted_at, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       (stock - coalesce(sum(quantity), 0))::BIGINT AS units_left,
       CASE WHEN stock <= 0 THEN counted_at ELSE min(created_at) FILTER (so_far >= stock) END AS ran_out_at
FROM movements
GROUP BY product_id, stock, counted_at
