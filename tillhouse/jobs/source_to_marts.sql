WITH offered AS (
    SELECT *, date_trunc('hour', created_at) AS hour FROM (${source_rows}) WHERE created_at >= DATE '2025-07-21'
),
roots AS (
    SELECT DISTINCT ON (table_name, key_value) * FROM offered
    ORDER BY hour, store_name, name, email, product_name, category, price, stock, created_at
),
customers AS (SELECT * FROM roots WHERE table_name = 'customers'),
stores AS (SELECT * FROM roots WHERE table_name = 'stores'),
products AS (SELECT * FROM roots WHERE table_name = 'products'),
employees AS (
    SELECT DISTINCT ON (e.key_value) e.* FROM offered e LEFT JOIN stores s ON s.store_id = e.store_id
    WHERE e.table_name = 'employees' AND (e.store_id IS NULL OR s.hour <= e.hour)
    ORDER BY e.hour, e.employee_name, e.store_id, e.created_at
),
transactions AS (
    SELECT DISTINCT t.*
    FROM offered t
    LEFT JOIN stores s ON s.store_id = t.store_id
    LEFT JOIN customers c ON c.customer_id = t.customer_id
    LEFT JOIN products p ON p.product_id = t.product_id
    LEFT JOIN employees e ON e.employee_id = t.employee_id
    WHERE t.table_name = 'transactions'
      AND (t.store_id IS NULL OR s.hour <= t.hour) AND (t.customer_id IS NULL OR c.hour <= t.hour)
      AND (t.product_id IS NULL OR p.hour <= t.hour) AND (t.employee_id IS NULL OR e.hour <= t.hour)
),
sold AS (
    SELECT t.store_id, t.created_at::DATE AS date, product_id, p.product_name, count(*) AS sales,
           sum(t.quantity)::BIGINT AS units, sum(p.price::DECIMAL(38, 2) * t.quantity) AS amount,
           count(p.price::DECIMAL(38, 2) * t.quantity) AS priced
    FROM transactions t JOIN products p USING (product_id)
    GROUP BY ALL
)
SELECT d.store_id, s.store_name, date, (sum(amount) OVER store_day)::DOUBLE AS total_penjualan,
       (sum(sales) OVER store_day)::BIGINT AS jumlah_transaksi,
       total_penjualan / nullif(sum(priced) OVER store_day, 0) AS avg_transaksi,
       d.product_id, d.product_name, units AS total_terjual
FROM sold d LEFT JOIN stores s ON s.store_id = d.store_id
WINDOW store_day AS (PARTITION BY d.store_id, date)
QUALIFY row_number() OVER (store_day ORDER BY units DESC NULLS LAST, d.product_id) = 1
