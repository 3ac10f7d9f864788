-- uses: transfers, judged(file_records)
SELECT transaction_id, sender_id, receiver_id, amount, currency, tx_time, tx_status,
       CASE WHEN tx_time < TIMESTAMP '2025-03-01' THEN strftime(tx_time, '%Y%m') ELSE 'live' END AS kept_in,
       CASE WHEN kept_in <> 'live' THEN first_run END AS archive_run
FROM (
    SELECT *, 1 AS first_run FROM transfers
    UNION ALL BY NAME SELECT *, 2 AS first_run FROM judged_file_records WHERE outcome = 'accepted'
)
