WITH landed AS (${landed_transactions})
SELECT * EXCLUDE (file_path, record_no) FROM landed WHERE problem IS NULL
UNION ALL BY NAME
SELECT record_id, problem FROM landed WHERE problem IS NOT NULL
