-- uses: flagged(file_records)
SELECT file_name, line_number, rule_type, transaction_id, violation_reason, violation_severity
FROM flagged_file_records
WHERE is_valid
