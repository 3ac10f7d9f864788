-- uses: validated(csv_read_records)
SELECT file_name, line_number, transaction_id, sender_id, receiver_id, amount, currency, tx_time, tx_status, faults,
       is_valid
FROM validated_csv_read_records
