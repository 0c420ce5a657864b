WITH offered AS (
    SELECT table_name, key_value, date_trunc('hour', created_at) AS batch_hour
    FROM (${source_rows})
    WHERE table_name IN ('stores', 'employees', 'products') AND created_at IS NOT NULL
),
batches AS (SELECT table_name, batch_hour, count(*) AS offered FROM offered GROUP BY ALL),
decided AS (
    SELECT b.*, (SELECT count(DISTINCT key_value) FROM offered o
                 WHERE o.table_name = b.table_name AND o.batch_hour < b.batch_hour)
                < CASE b.table_name WHEN 'products' THEN 30 ELSE 1 END AS taken
    FROM batches b
),
accepted AS (SELECT o.* FROM offered o JOIN decided d USING (table_name, batch_hour) WHERE d.taken)
SELECT table_name, batch_hour, d.offered,
       (SELECT count(DISTINCT key_value) FROM accepted a
        WHERE a.table_name = d.table_name AND a.batch_hour < d.batch_hour) AS rows_before,
       taken,
       (SELECT count(DISTINCT key_value) FROM accepted a
        WHERE a.table_name = d.table_name AND a.batch_hour <= d.batch_hour) AS rows_after
FROM decided d
