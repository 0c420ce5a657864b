WITH fact AS (SELECT * FROM (${fact}) WHERE product_created_at::DATE BETWEEN DATE '2025-07-21' AND date),
names AS (
    SELECT DISTINCT d.date, s.store_id, s.store_name
    FROM (SELECT DISTINCT date FROM fact) d
    JOIN raw_stores s ON s.created_at::DATE BETWEEN DATE '2025-07-21' AND d.date
)
SELECT store_id, store_name, date, sum(amount)::DOUBLE AS total_penjualan, count(*) AS jumlah_transaksi,
       sum(amount)::DOUBLE / count(amount) AS avg_transaksi
FROM fact LEFT JOIN names USING (date, store_id)
GROUP BY ALL
