WITH catalogue AS (${current_products}),
offers AS (FROM incoming_products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY offer_id DESC) = 1),
changed AS (
    SELECT o.* EXCLUDE (offer_id), CASE WHEN c.product_id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
           c.price AS old_price
    FROM offers o LEFT JOIN catalogue c ON c.product_id = o.product_id
    WHERE c.product_id IS NULL OR o.product_name IS DISTINCT FROM c.product_name
       OR o.category IS DISTINCT FROM c.category OR o.price IS DISTINCT FROM c.price OR o.stock IS DISTINCT FROM c.stock
)
SELECT * FROM changed
UNION ALL
SELECT *, 'unchanged', price FROM catalogue WHERE product_id NOT IN (SELECT product_id FROM changed)
