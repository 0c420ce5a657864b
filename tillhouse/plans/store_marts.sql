-- The three store marts side by side.
SELECT store_id, store_name, date, sum(amount)::DOUBLE AS total_penjualan, count(*) AS jumlah_transaksi,
       sum(amount)::DOUBLE / count(amount) AS avg_transaksi
FROM (${fact})
LEFT JOIN (SELECT DISTINCT store_id, store_name FROM raw_stores) USING (store_id)
GROUP BY ALL
