-- The stored transactions as the text of their exported records.
-- uses: transfers
SELECT tx_id AS turn, transaction_id AS raw_transaction_id, sender_id::VARCHAR AS raw_sender_id,
       receiver_id::VARCHAR AS raw_receiver_id, amount::VARCHAR AS raw_amount, currency AS raw_currency,
       strftime(tx_time, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS raw_timestamp, tx_status AS raw_status, false AS has_surplus
FROM transfers
