WITH headers AS (
    SELECT replace(table_name, 'raw_', '') AS folder, string_agg(column_name, ',' ORDER BY ordinal_position) AS header
    FROM information_schema.columns
    WHERE starts_with(table_name, 'raw_') AND column_name <> 'arrived_at'
    GROUP BY table_name
),
files AS (
    SELECT file_path, count(*) FILTER (record_no <> 1) AS record_count, sum(strlen(record_text))::BIGINT AS text_bytes,
           count(*) FILTER (record_no = 1 AND record_text = header) > 0 AS header_matches,
           list(record_no || ':' || record_text ORDER BY record_no, record_text) AS content
    FROM landing_records LEFT JOIN headers ON folder = split_part(file_path, '/', 2)
    GROUP BY file_path
)
SELECT * EXCLUDE (content), nullif(min(file_path) OVER (PARTITION BY content), file_path) AS copy_of FROM files
