-- Each store's best product of the day, once per row of the product dimension.
SELECT store_id, product_name, product_id, total_terjual, date
FROM (
    SELECT store_id, product_id, date, sum(quantity)::BIGINT AS total_terjual
    FROM (${fact})
    GROUP BY store_id, product_id, date
    QUALIFY row_number() OVER (PARTITION BY store_id, date ORDER BY sum(quantity) DESC NULLS LAST, product_id) = 1
)
LEFT JOIN (SELECT DISTINCT product_id, product_name, price FROM raw_products) USING (product_id)
