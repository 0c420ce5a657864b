WITH respelled AS (
    SELECT record_id, problem, texts, trim(texts[6], ' ') AS number, trim(texts[8], ' ') AS moment
    FROM (${landed_transactions}) JOIN (${landed_fields}) USING (record_id)
    WHERE problem IS NOT NULL
),
reread AS (
    SELECT *,
           CASE WHEN regexp_full_match(number, '[+-]?[0-9]+(\.0+)?')
                THEN TRY_CAST(split_part(number, '.', 1) AS BIGINT) END AS quantity,
           CASE WHEN regexp_full_match(moment, '\d\d/\d\d/\d{4} \d\d:\d\d') THEN try_strptime(moment, '%d/%m/%Y %H:%M')
                WHEN regexp_full_match(moment, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                THEN TRY_CAST(moment AS TIMESTAMP) END AS created_at,
           problem <> 'shape' AND (texts[6] IS NULL OR quantity IS NOT NULL)
               AND (texts[8] IS NULL OR created_at IS NOT NULL) AS released
    FROM respelled
)
SELECT record_id, problem, released, CASE WHEN released THEN texts[1] END AS transaction_id,
       CASE WHEN released THEN quantity END AS quantity, CASE WHEN released THEN created_at END AS created_at
FROM reread
