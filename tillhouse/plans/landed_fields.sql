-- Each landed data record as a list of fields (null if the quoting is broken), also read as each type.
SELECT *,
       [CASE WHEN regexp_full_match(f, '[+-]?[0-9]+') THEN TRY_CAST(f AS BIGINT) END FOR f IN texts] AS wholes,
       [CASE WHEN regexp_full_match(f, '[+-]?[0-9]{1,16}(\.[0-9]{1,2})?') THEN TRY_CAST(f AS DECIMAL(18, 2)) END
        FOR f IN texts] AS prices,
       [CASE WHEN regexp_full_match(f, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?') AND f >= '0001'
             THEN TRY_CAST(f AS TIMESTAMP) END FOR f IN texts] AS moments
FROM (
    SELECT * EXCLUDE (pieces),
           CASE WHEN array_to_string(pieces, '') = record_text || ','
                THEN [nullif(CASE WHEN p[1] = '"' THEN replace(p[2:-3], '""', '"') ELSE left(p, -1) END, '')
                      FOR p IN pieces] END AS texts
    FROM (
        SELECT *, regexp_extract_all(record_text || ',', '("([^"]|"")*"|[^",\r\n]*),') AS pieces
        FROM landing_records
        WHERE record_no <> 1
    )
)
