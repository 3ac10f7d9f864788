-- uses: transfers
SELECT transaction_id, sender_id, receiver_id, amount, currency, tx_time, tx_status, 'transactions' AS topic,
       printf('{"transaction_id":%s,"sender_id":%d,"receiver_id":%d,"amount":%s,'
              || '"currency":%s,"timestamp":"%s","status":%s}',
              to_json(transaction_id)::VARCHAR, sender_id, receiver_id, amount::VARCHAR, to_json(currency)::VARCHAR,
              strftime(tx_time, '%Y-%m-%dT%H:%M:%S.%f+00:00'), to_json(tx_status)::VARCHAR) AS payload
FROM transfers
