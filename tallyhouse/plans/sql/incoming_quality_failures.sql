-- uses: file_records
WITH cells AS (
    SELECT file_name, line_number, sender_id, receiver_id,
           count(*) OVER (PARTITION BY raw_transaction_id) AS copies,
           ['transaction_id', 'sender_id', 'receiver_id', 'amount', 'currency', 'timestamp', 'status'] AS fields,
           [raw_transaction_id, raw_sender_id, raw_receiver_id, raw_amount, raw_currency, raw_timestamp, raw_status]
               AS raws
    FROM file_records
), long AS (
    SELECT *, unnest(fields) AS column_name, unnest(raws) AS raw_value FROM cells
), failed AS (
    SELECT *, 'not_null' AS check_name FROM long WHERE raw_value IS NULL
    UNION ALL SELECT *, 'unique' FROM long WHERE column_name = 'transaction_id' AND raw_value IS NOT NULL AND copies > 1
    UNION ALL SELECT *, 'accepted_values' FROM long
        WHERE column_name = 'currency' AND raw_value NOT IN ('HKD', 'PHP', 'USD', 'EUR', 'GBP')
           OR column_name = 'status' AND raw_value NOT IN ('pending', 'completed', 'failed')
    UNION ALL SELECT *, 'relationships' FROM long
        WHERE CASE column_name WHEN 'sender_id' THEN sender_id WHEN 'receiver_id' THEN receiver_id END
              NOT IN (SELECT user_id FROM app_users UNION ALL SELECT 0)
    UNION ALL SELECT *, 'expression_is_true' FROM long WHERE column_name = 'receiver_id' AND receiver_id = sender_id
)
SELECT file_name, line_number, column_name, check_name, raw_value FROM failed
