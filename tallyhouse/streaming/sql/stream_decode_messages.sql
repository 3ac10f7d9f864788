-- uses: message_records
SELECT topic, partition_id, msg_offset, transaction_id, sender_id, receiver_id, amount, currency, tx_time, tx_status,
       faults, is_valid
FROM message_records
