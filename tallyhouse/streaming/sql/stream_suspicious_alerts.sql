-- uses: flagged(message_records)
SELECT topic, partition_id, msg_offset, rule_type, transaction_id, sender_id, amount, violation_reason,
       violation_severity
FROM flagged_message_records
WHERE is_valid
