SELECT store_id, date, sum(amount)::DOUBLE AS revenue, count(*) AS sale_count,
       sum(amount)::DOUBLE / count(*) AS avg_amount
FROM (${sales})
GROUP BY store_id, date
