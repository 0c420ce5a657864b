WITH marked AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY customer_id, store_id ORDER BY created_at)
                           + INTERVAL 30 MINUTE AS is_new
    FROM (SELECT DISTINCT * FROM raw_transactions)
    WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND created_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY customer_id, store_id ORDER BY created_at) AS session_no
    FROM marked
)
SELECT customer_id, store_id, min(created_at) AS started_at, max(created_at) AS ended_at,
       count(*) AS transaction_count, coalesce(sum(quantity), 0)::BIGINT AS units
FROM numbered
GROUP BY customer_id, store_id, session_no
