WITH landed AS (SELECT *, regexp_replace(file_path, '/[^/]*$', '') AS folder FROM (${landed_transactions}))
SELECT folder, count(*) - count(problem) AS good_records, count(problem) AS bad_records,
       count(*) FILTER (problem IS NULL AND NOT ends_with(folder, 'created_date=' || created_at::DATE))
           AS misfiled_records,
       coalesce(sum(quantity) FILTER (problem IS NULL), 0)::BIGINT AS units
FROM landed
GROUP BY folder
