-- Walks each history move by move, keeping count of the units held and of those given back.
WITH RECURSIVE moves AS (
    SELECT *, row_number() OVER history AS step, sum(greatest(quantity, 0)) OVER history AS bought
    FROM (SELECT DISTINCT * FROM raw_transactions)
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND created_at IS NOT NULL AND quantity <> 0
    WINDOW history AS (PARTITION BY customer_id, product_id ORDER BY created_at, quantity < 0, transaction_id)
),
earlier(customer_id, product_id, step, held, given_back) AS (
    SELECT customer_id, product_id, step, 0::BIGINT, 0::BIGINT FROM moves WHERE step = 1
    UNION ALL
    SELECT customer_id, product_id, step + 1, greatest(held + quantity, 0),
           given_back + greatest(least(held, -quantity), 0)
    FROM earlier JOIN moves USING (customer_id, product_id, step)
)
SELECT r.transaction_id, r.customer_id, r.product_id, r.created_at AS returned_at, -r.quantity AS units,
       p.transaction_id AS purchase_id, p.created_at AS bought_at, least(held, -r.quantity) AS covered_units,
       held >= -r.quantity AS is_covered
FROM moves r
JOIN earlier USING (customer_id, product_id, step)
LEFT JOIN moves p
  ON p.customer_id = r.customer_id AND p.product_id = r.product_id AND p.step < r.step AND p.quantity > 0
 AND given_back >= p.bought - p.quantity AND given_back < p.bought
WHERE r.quantity < 0
