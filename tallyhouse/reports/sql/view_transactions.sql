-- uses: labelled
SELECT transaction_id, transaction_date, tx_time AS transaction_datetime, known_sender AS sender,
       known_receiver AS receiver, tx_status AS status, currency, amount, load_id::VARCHAR AS load_id
FROM labelled
