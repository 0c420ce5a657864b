WITH sales AS (${sales}),
profiles AS (
    SELECT customer_id, ((SELECT max(date) FROM sales) - max(date))::INT AS recency_days,
           count(DISTINCT date) AS sale_days, sum(amount) AS amount, count(*) OVER () AS n
    FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, recency_days, sale_days, amount::DOUBLE AS revenue,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY sale_days) - 1) // n)::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // n)::INT AS m_score
FROM profiles
