SELECT month_start, store_id, category, grouping(month_start) = 1 AS all_months, grouping(store_id) = 1 AS all_stores,
       grouping(category) = 1 AS all_categories, count(*) AS sale_count, sum(quantity)::BIGINT AS units,
       sum(amount)::DOUBLE AS revenue, count(DISTINCT customer_id) AS customer_count
FROM (${sales})
GROUP BY CUBE (month_start, store_id, category)
HAVING count(*) > 0
