-- The transactions that the stream loader stores, with the position of their message.
-- uses: judged(message_records)
SELECT transaction_id, sender_id, receiver_id, amount, currency, tx_time, tx_status, topic, partition_id, msg_offset
FROM judged_message_records
WHERE outcome = 'accepted'
