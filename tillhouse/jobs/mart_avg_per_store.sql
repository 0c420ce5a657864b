SELECT store_id, store_name, date, avg_transaksi FROM (${store_marts})
