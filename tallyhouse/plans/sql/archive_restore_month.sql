-- uses: transfers, judged(file_records)
SELECT transaction_id, sender_id, receiver_id, amount, currency, tx_time, tx_status,
       CASE WHEN stays_archived THEN strftime(tx_time, '%Y%m') ELSE 'live' END AS kept_in,
       CASE WHEN stays_archived THEN 1 END AS archive_run
FROM (
    SELECT *, tx_time < TIMESTAMP '2025-02-01' AS stays_archived FROM transfers
    UNION ALL BY NAME SELECT *, false AS stays_archived FROM judged_file_records WHERE outcome = 'accepted'
)
