WITH counts AS (
    SELECT employee_id, date_trunc('month', created_at)::DATE AS month_start, count(*) AS transaction_count,
           count(*) FILTER (quantity < 0) AS returns
    FROM (SELECT DISTINCT * FROM raw_transactions)
    WHERE employee_id IS NOT NULL AND quantity IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
),
rated AS (
    SELECT *, sum(returns) OVER chain / sum(transaction_count) OVER chain AS chain_rate,
           returns / transaction_count AS return_rate
    FROM counts
    WINDOW chain AS (PARTITION BY month_start)
)
SELECT *, (return_rate - chain_rate) / nullif(sqrt(chain_rate * (1 - chain_rate) / transaction_count), 0) AS z_score
FROM rated
