-- Each product's newest row.
SELECT *
FROM raw_products
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY created_at DESC NULLS LAST, price DESC NULLS LAST, product_name DESC NULLS LAST,
             category DESC NULLS LAST, stock DESC NULLS LAST
) = 1
