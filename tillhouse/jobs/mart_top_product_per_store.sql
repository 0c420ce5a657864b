SELECT store_id, product_name, product_id, total_terjual, date FROM (${top_product_mart})
