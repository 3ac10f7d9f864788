-- uses: transfers, statuses
SELECT transaction_id, tx_date AS date_key, coalesce(s.user_id, -1) AS sender_key,
       coalesce(r.user_id, -1) AS receiver_key,
       coalesce(currency_id, -1) AS currency_key, coalesce(transaction_status_id, -1) AS transaction_status_key,
       amount, tx_time AS transaction_datetime
FROM transfers
LEFT JOIN app_users s ON s.user_id = sender_id
LEFT JOIN app_users r ON r.user_id = receiver_id
LEFT JOIN currencies ON currency_code = currency
LEFT JOIN statuses ON transaction_status = tx_status
