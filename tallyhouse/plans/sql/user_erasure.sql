-- uses: fact_transaction_full
WITH users AS (
    SELECT user_id::VARCHAR AS row_id, last_name AS detail FROM app_users WHERE user_id NOT IN (7, 12)
), payments AS (
    SELECT transaction_id AS row_id, amount,
           (CASE sender_id WHEN 7 THEN -2 WHEN 12 THEN -3 ELSE sender_id END)::VARCHAR AS sender,
           (CASE receiver_id WHEN 7 THEN -2 WHEN 12 THEN -3 ELSE receiver_id END)::VARCHAR AS receiver
    FROM staged_transactions
), rejects AS (
    SELECT *, ltrim(regexp_extract(raw_sender_id, '[0-9]+'), '0') IN ('7', '12') AS by_user,
           ltrim(regexp_extract(raw_receiver_id, '[0-9]+'), '0') IN ('7', '12') AS to_user
    FROM transaction_errors
)
SELECT table_name, row_id, sender, receiver, amount, detail
FROM (
    SELECT unnest(['app_users', 'users', 'dim_user']) AS table_name, * FROM users
    UNION ALL BY NAME SELECT 'dim_user' AS table_name, '-1' AS row_id, 'N/A' AS detail
    UNION ALL BY NAME SELECT unnest(['staged_transactions', 'transactions']) AS table_name, * FROM payments
    UNION ALL BY NAME
    SELECT 'fact_transaction' AS table_name, transaction_id AS row_id, amount,
           if(sender_key IN (7, 12), -1, sender_key)::VARCHAR AS sender,
           if(receiver_key IN (7, 12), -1, receiver_key)::VARCHAR AS receiver
    FROM fact_transaction_full
    UNION ALL BY NAME
    SELECT 'transaction_errors' AS table_name, error_id::VARCHAR AS row_id, if(by_user, NULL, raw_sender_id) AS sender,
           if(to_user, NULL, raw_receiver_id) AS receiver, if(by_user OR to_user, 'erased', error_text) AS detail
    FROM rejects
    UNION ALL BY NAME
    SELECT 'suspicious_transactions' AS table_name, flag_id::VARCHAR AS row_id,
           CASE violation_reason WHEN 'Sender 7 is blacklisted' THEN 'Sender -2 is blacklisted'
                                 WHEN 'Sender 12 is blacklisted' THEN 'Sender -3 is blacklisted'
                                 ELSE violation_reason END AS detail
    FROM suspicious_transactions
)
