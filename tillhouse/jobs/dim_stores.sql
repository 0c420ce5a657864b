SELECT DISTINCT store_id, store_name FROM raw_stores
