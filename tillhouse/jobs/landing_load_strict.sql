SELECT file_path, count(record_id) AS record_count, count(problem) AS bad_count,
       min(record_no) FILTER (problem IS NOT NULL) AS first_bad_record_no, count(problem) = 0 AS loaded,
       CASE WHEN count(problem) = 0 THEN count(record_id) ELSE 0 END AS staged_rows,
       CASE WHEN count(problem) = 0 THEN coalesce(sum(quantity), 0) ELSE 0 END::BIGINT AS staged_quantity
FROM (SELECT DISTINCT file_path FROM landing_records WHERE starts_with(file_path, 'staging/transactions/'))
LEFT JOIN (${landed_transactions}) USING (file_path)
GROUP BY file_path
