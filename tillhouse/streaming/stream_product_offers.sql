SELECT product_id, product_name, category, price, stock, created_at, offer_id,
       count(*) OVER same_product AS offer_count, min(price) OVER same_product AS lowest_price
FROM incoming_products
WINDOW same_product AS (PARTITION BY product_id)
QUALIFY offer_id = max(offer_id) OVER same_product
