SELECT store_id, store_name, date, total_penjualan FROM (${store_marts})
