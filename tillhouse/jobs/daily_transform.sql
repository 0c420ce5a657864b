WITH stores AS (${store_marts}),
marts (mart, date, entity_id, entity_name, product_id, measure) AS (
    SELECT 'top_product', date, store_id, product_name, product_id, total_terjual::DOUBLE FROM (${top_product_mart})
    UNION ALL SELECT 'store_sales', date, store_id, store_name, NULL, total_penjualan FROM stores
    UNION ALL SELECT 'store_count', date, store_id, store_name, NULL, jumlah_transaksi FROM stores
    UNION ALL SELECT 'store_avg', date, store_id, store_name, NULL, avg_transaksi FROM stores
    UNION ALL SELECT 'customer_avg', date, customer_id, customer_name, NULL, avg_pembelian FROM (${customer_mart})
)
SELECT * FROM marts WHERE date = DATE '2025-07-21'
