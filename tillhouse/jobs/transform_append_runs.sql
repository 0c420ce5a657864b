WITH runs AS (
    SELECT logical_date - 1 AS date, row_number() OVER (PARTITION BY logical_date) AS appended
    FROM daily_runs WHERE job_name = 'transform' AND run_state = 'success'
)
SELECT store_id, store_name, date, jumlah_transaksi * appended AS jumlah_transaksi
FROM (${store_marts}) JOIN runs USING (date)
