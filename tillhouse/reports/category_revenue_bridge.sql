WITH monthly AS (
    SELECT product_id, date_trunc('month', created_at)::DATE AS month_start, sum(quantity) AS units,
           (sum(amount) * 100)::HUGEINT AS cents
    FROM (${sales_at_their_price}) WHERE amount IS NOT NULL GROUP BY ALL
),
earlier AS (
    SELECT product_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, units AS old_units, cents AS old_cents
    FROM monthly
),
pairs AS (
    SELECT *, coalesce(cents, 0) - coalesce(old_cents, 0) AS change,
           CASE WHEN units > 0 AND old_units > 0 THEN (units - old_units) * old_cents // old_units END AS volume
    FROM monthly FULL JOIN earlier USING (product_id, month_start)
),
days AS (
    SELECT date_trunc('month', created_at)::DATE AS month, count(DISTINCT created_at::DATE) AS covered,
           covered = day(last_day(month)) AS is_whole
    FROM raw_transactions GROUP BY month
)
SELECT nullif(translate(trim(category, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
           AS category,
       month_start, coalesce(sum(old_cents), 0) / 100 AS previous_revenue,
       if(past.covered > 0, coalesce(sum(volume), 0) / 100, NULL) AS volume_effect,
       if(past.covered > 0, coalesce(sum(change - volume), 0) / 100, NULL) AS price_effect,
       if(past.covered > 0, coalesce(sum(change) FILTER (volume IS NULL), 0) / 100, NULL) AS range_effect,
       coalesce(sum(cents), 0) / 100 AS revenue, own.covered AS days_covered,
       coalesce(past.covered, 0) AS previous_days_covered,
       bool_or(own.is_whole AND past.is_whole) IS NOT TRUE AS is_partial
FROM pairs
JOIN (${current_products}) USING (product_id)
JOIN days own ON own.month = month_start
LEFT JOIN days past ON past.month = month_start - INTERVAL 1 MONTH
GROUP BY 1, 2, own.covered, past.covered
