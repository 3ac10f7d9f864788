-- The error log of a file load, without the wording of its reasons.
-- uses: judged(file_records)
SELECT file_name, line_number, raw_transaction_id, raw_sender_id, raw_receiver_id, raw_amount, raw_currency,
       raw_timestamp, raw_status, CASE WHEN is_valid THEN 'integrity_error' ELSE 'schema_error' END AS error_type
FROM judged_file_records
WHERE outcome <> 'accepted'
