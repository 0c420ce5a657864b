WITH stored (table_name, date) AS (
    SELECT 'fact', date FROM (${fact})
    UNION ALL SELECT unnest(['store_sales', 'store_count', 'store_avg']), date FROM (${store_marts})
    UNION ALL SELECT 'customer_avg', date FROM (${customer_mart})
    UNION ALL SELECT 'top_product', date FROM (${top_product_mart})
)
SELECT table_name, date, count(*) AS row_count FROM stored GROUP BY ALL
