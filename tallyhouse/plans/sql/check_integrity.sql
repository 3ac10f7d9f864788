-- uses: judged(file_records)
SELECT file_name, line_number, transaction_id, outcome FROM judged_file_records WHERE is_valid
