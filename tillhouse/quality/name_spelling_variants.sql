SELECT table_name, key_value, min(spelling) AS first_spelling, count(DISTINCT spelling) AS spellings
FROM (SELECT *, coalesce(store_name, employee_name, name, product_name) AS spelling FROM (${source_rows}))
GROUP BY table_name, key_value, nfc_normalize(lower(regexp_replace(spelling, '^ +| +$', '', 'g')))
HAVING spellings > 1
