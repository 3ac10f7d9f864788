-- Transfers with the labels that reports show. The `known_` names are null for a party who is not a user.
-- uses: transfers, statuses
SELECT t.*,
       coalesce(c.currency_code, 'N/A') AS currency_code,
       coalesce(c.currency_name, 'N/A') AS currency_name,
       coalesce(st.transaction_status, 'N/A') AS transaction_status,
       CASE WHEN tx_date = DATE '1900-01-01' THEN 'N/A' ELSE dayname(tx_date) END AS day_name,
       s.first_name || ' ' || s.last_name AS known_sender,
       r.first_name || ' ' || r.last_name AS known_receiver,
       coalesce(known_sender, 'N/A N/A') AS sender,
       coalesce(known_receiver, 'N/A N/A') AS receiver
FROM transfers t
LEFT JOIN currencies c ON c.currency_code = t.currency
LEFT JOIN statuses st ON st.transaction_status = t.tx_status
LEFT JOIN app_users s ON s.user_id = t.sender_id
LEFT JOIN app_users r ON r.user_id = t.receiver_id
