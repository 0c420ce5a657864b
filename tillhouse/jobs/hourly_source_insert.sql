WITH offered AS (
    SELECT *, coalesce(date_trunc('hour', created_at), 'infinity') AS turn FROM (${source_rows})
),
roots AS (
    SELECT table_name, key_value, min(turn) AS since
    FROM offered WHERE table_name IN ('stores', 'products', 'customers') GROUP BY ALL
),
parents AS (
    SELECT * FROM roots
    UNION ALL
    SELECT o.table_name, o.key_value, min(o.turn)
    FROM offered o LEFT JOIN roots s ON s.table_name = 'stores' AND s.key_value = o.store_id
    WHERE o.table_name = 'employees' AND (o.store_id IS NULL OR s.since <= o.turn)
    GROUP BY ALL
),
checked AS (
    SELECT o.table_name, o.key_value, o.turn,
           (o.table_name IN ('employees', 'transactions')
            AND o.store_id IS NOT NULL AND (s.since <= o.turn) IS NOT TRUE)
           OR (o.table_name = 'transactions' AND (
               (o.customer_id IS NOT NULL AND (c.since <= o.turn) IS NOT TRUE)
               OR (o.product_id IS NOT NULL AND (p.since <= o.turn) IS NOT TRUE)
               OR (o.employee_id IS NOT NULL AND (e.since <= o.turn) IS NOT TRUE))) AS is_orphan
    FROM offered o
    LEFT JOIN parents s ON s.table_name = 'stores' AND s.key_value = o.store_id
    LEFT JOIN parents c ON c.table_name = 'customers' AND c.key_value = o.customer_id
    LEFT JOIN parents p ON p.table_name = 'products' AND p.key_value = o.product_id
    LEFT JOIN parents e ON e.table_name = 'employees' AND e.key_value = o.employee_id
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, key_value, is_orphan ORDER BY turn) AS n FROM checked
)
SELECT table_name, nullif(turn, 'infinity') AS batch_hour, count(*) AS offered,
       count(*) FILTER (NOT is_orphan AND n = 1) AS inserted,
       count(*) FILTER (NOT is_orphan AND n > 1) AS duplicates,
       count(*) FILTER (is_orphan) AS orphans
FROM numbered
GROUP BY ALL
