-- uses: transfers, file_records
WITH versions AS (
    SELECT transaction_id, sender_id, receiver_id, amount, currency, tx_time, tx_status, 0 AS turn FROM transfers
    UNION ALL
    SELECT transaction_id, sender_id, receiver_id, amount, currency, tx_time, tx_status, turn
    FROM file_records WHERE is_valid
)
SELECT transaction_id, sender_id, receiver_id, amount, currency, tx_time AS transaction_datetime,
       tx_time::DATE AS transaction_date, tx_status AS status,
       CASE WHEN turn = 0 THEN 'kept' WHEN min(turn) OVER (PARTITION BY transaction_id) = 0 THEN 'replaced'
            ELSE 'inserted' END AS merge_action
FROM versions
QUALIFY turn = max(turn) OVER (PARTITION BY transaction_id)
