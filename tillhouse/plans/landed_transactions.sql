-- Each landed transaction record with its typed fields and its problem, if it has one.
SELECT record_id, file_path, record_no,
       CASE WHEN texts IS NULL OR len(texts) <> 8 THEN 'shape'
            WHEN texts[6] IS NOT NULL AND wholes[6] IS NULL THEN 'quantity'
            WHEN texts[8] IS NOT NULL AND moments[8] IS NULL THEN 'created_at' END AS problem,
       texts[1] AS transaction_id, texts[2] AS customer_id, texts[3] AS product_id, texts[4] AS employee_id,
       texts[5] AS store_id, wholes[6] AS quantity, texts[7] AS payment_method, moments[8] AS created_at
FROM (${landed_fields})
WHERE starts_with(file_path, 'staging/transactions/')
