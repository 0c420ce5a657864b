WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
numbered AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts),
runs AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS run FROM numbered
),
repeated AS (SELECT * FROM runs WHERE place >= 8 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place - back) AS covered_words FROM repeated, range(8) AS steps(back) GROUP BY doc_id
),
counts AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(whole, '[^\pL\pM]+', '', 'g')) AS n_letters,
           len(regexp_extract_all(whole, '\p{Lu}')) AS n_upper, len(regexp_extract_all(whole, '\p{Nd}')) AS n_digits,
           len(regexp_extract_all(whole, '[.!?。！？؟।]')) AS n_ends,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) AS n_lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered_words, 0) AS n_repeat_words
    FROM parts LEFT JOIN covered USING (doc_id)
),
judged AS (
    SELECT *,
           [n_words < 20, 100 * n_repeat_words > 30 * n_words, 5 * n_symbols > n_words, 5 * n_dup_lines > 2 * n_lines,
            word_chars NOT BETWEEN 2 * n_words AND 15 * n_words, 2 * n_upper > n_letters,
            10 * n_letters < 7 * word_chars, 2 * n_digits > word_chars, 200 * n_ends < n_words,
            5 * n_ends > 3 * n_words, n_words < 3 * n_lines]::INTEGER[] AS fails
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, fails[1] + fails[2] > 0 AS base_failed,
       list_sum(list_select(fails, [1, 2, 3, 4, 6])) = 0 AND list_sum(fails) <= 1 AS kept,
       list_sum([fails[bit + 1] << bit FOR bit IN range(11)])::BIGINT AS failures, 2 AS policy_version
FROM judged
