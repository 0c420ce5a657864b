WITH paid AS (
    SELECT *, coalesce(nullif(
        translate(trim(payment_method, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''
    ), 'unknown') AS method
    FROM (${sales})
)
SELECT store_id, month_start, method, count(*) AS sale_count, sum(amount)::DOUBLE AS revenue,
       median(amount::DECIMAL(38, 3))::DOUBLE AS median_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY store_id, month_start) AS sale_share
FROM paid
GROUP BY store_id, month_start, method
