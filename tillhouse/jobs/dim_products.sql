SELECT DISTINCT product_id, product_name, price FROM raw_products
