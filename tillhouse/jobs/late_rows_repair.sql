WITH fact AS (SELECT *, arrived_at::DATE - date >= 2 AS is_late FROM (${fact}))
SELECT store_id, date, (sum(amount) FILTER (NOT is_late))::DOUBLE AS sales_before, sum(amount)::DOUBLE AS sales_after,
       count(*) FILTER (is_late) AS late_rows, date IN (SELECT date FROM fact WHERE is_late) AS restated
FROM fact
GROUP BY store_id, date
