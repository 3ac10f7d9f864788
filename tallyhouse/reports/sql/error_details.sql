SELECT e.error_id::VARCHAR AS error_id, load_id::VARCHAR AS load_id, line_number::VARCHAR AS line_number,
       left(raw_transaction_id, 20) AS raw_transaction_id, left(raw_sender_id, 20) AS raw_sender_id,
       left(raw_receiver_id, 20) AS raw_receiver_id, left(raw_amount, 20) AS raw_amount,
       raw_currency, raw_timestamp, raw_status, error_text, error_type,
       make_timestamp(epoch_us(created_at)) AS created_at,
       (row_number() OVER (ORDER BY e.error_id) + 999) // 1000 AS page_no
FROM transaction_errors e
