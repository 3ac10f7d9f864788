-- uses: validate_records, stream_decode_messages, transfers
SELECT transaction_id,
       count(*) FILTER (origin = 'file') AS file_records,
       count(*) FILTER (origin = 'stream') AS messages,
       count(*) FILTER (origin = 'history') AS stored_rows,
       count(DISTINCT (sender_id, receiver_id, amount, currency, tx_time, tx_status)) AS versions,
       CASE WHEN versions = 1 THEN 'resent' ELSE 'conflict' END AS verdict
FROM (
    SELECT 'file' AS origin, * FROM validate_records WHERE is_valid
    UNION ALL BY NAME SELECT 'stream' AS origin, * FROM stream_decode_messages WHERE is_valid
    UNION ALL BY NAME SELECT 'history' AS origin, * FROM transfers
)
GROUP BY transaction_id
HAVING count(*) > 1
