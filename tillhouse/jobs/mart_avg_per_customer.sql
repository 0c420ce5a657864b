SELECT customer_id, customer_name, date, avg_pembelian FROM (${customer_mart})
