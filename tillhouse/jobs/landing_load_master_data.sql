WITH landed AS (${landed_fields})
SELECT record_id, 'customers' AS table_name, texts[1] AS entity_id, texts[2] AS entity_name, texts[3] AS email,
       NULL AS category, NULL AS price, NULL AS stock, moments[4] AS created_at
FROM landed
WHERE starts_with(file_path, 'staging/customers/') AND len(texts) = 4 AND (texts[4] IS NULL) = (moments[4] IS NULL)
UNION ALL
SELECT record_id, 'products', texts[1], texts[2], NULL, texts[3], prices[4], wholes[5], moments[6]
FROM landed
WHERE starts_with(file_path, 'staging/products/') AND len(texts) = 6 AND (texts[4] IS NULL) = (prices[4] IS NULL)
  AND (texts[5] IS NULL) = (wholes[5] IS NULL) AND (texts[6] IS NULL) = (moments[6] IS NULL)
