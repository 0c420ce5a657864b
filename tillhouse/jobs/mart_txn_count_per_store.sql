SELECT store_id, store_name, date, jumlah_transaksi FROM (${store_marts})
