WITH last_day AS (SELECT (${last_logical_date}) - 1),
daily AS (
    SELECT product_id, (FROM last_day) - created_at::DATE AS age, sum(quantity) AS units
    FROM (SELECT DISTINCT * FROM raw_transactions) SEMI JOIN raw_products USING (product_id)
    WHERE quantity > 0 AND (FROM last_day) - created_at::DATE BETWEEN 0 AND 27
    GROUP BY ALL
),
calendar AS (SELECT product_id, unnest(range(28)) AS age FROM daily GROUP BY product_id),
demand AS (
    SELECT product_id, sum(units) / 28 AS daily_demand, stddev_pop(coalesce(units, 0)) AS daily_deviation
    FROM calendar LEFT JOIN daily USING (product_id, age) GROUP BY product_id
)
SELECT *, 1.645 * daily_deviation * sqrt(7) AS safety_stock,
       ceil(daily_demand * 7 + safety_stock)::BIGINT AS reorder_point
FROM demand
