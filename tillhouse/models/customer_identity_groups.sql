WITH RECURSIVE addresses AS (
    SELECT DISTINCT customer_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM raw_customers WHERE contains(email, '@')
),
usable AS (SELECT * FROM addresses QUALIFY count(*) OVER (PARTITION BY address) <= 10),
reached (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM raw_customers
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reached r JOIN usable a ON a.customer_id = r.other_id JOIN usable b ON b.address = a.address
)
SELECT customer_id, min(other_id) AS group_id, count(DISTINCT other_id) AS group_size FROM reached GROUP BY customer_id
