-- uses: transfers, judged(file_records), accepted_messages, warehouse_quality_checks
WITH from_files AS (SELECT * FROM judged_file_records WHERE outcome = 'accepted'),
stored AS (
    SELECT 'history' AS origin, tx_time, currency, amount FROM transfers
    UNION ALL SELECT 'file', tx_time, currency, amount FROM from_files
    UNION ALL SELECT 'stream', tx_time, currency, amount
    FROM accepted_messages ANTI JOIN from_files USING (transaction_id)
)
SELECT CASE WHEN year(tx_time) BETWEEN 2023 AND 2030 THEN tx_time::DATE ELSE DATE '1900-01-01' END AS tx_date,
       coalesce(c.currency_code, 'N/A') AS currency_code, count(*) AS tx_count, sum(amount) AS total_amount,
       count(*) FILTER (origin = 'history') AS from_history,
       count(*) FILTER (origin = 'file') AS from_files,
       count(*) FILTER (origin = 'stream') AS from_stream
FROM stored LEFT JOIN currencies c ON c.currency_code = currency
WHERE (SELECT sum(failures) FROM warehouse_quality_checks) = 0
GROUP BY 1, 2
