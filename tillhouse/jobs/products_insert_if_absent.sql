SELECT *, false AS inserted
FROM raw_products
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY created_at NULLS LAST, product_name NULLS LAST, category NULLS LAST, price NULLS LAST, stock NULLS LAST
) = 1
UNION ALL
SELECT * EXCLUDE (offer_id), true
FROM incoming_products
WHERE product_id NOT IN (SELECT product_id FROM raw_products)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY offer_id) = 1
