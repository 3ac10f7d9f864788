-- uses: judged(message_records), flagged(message_records)
SELECT topic, partition_id, msg_offset,
       CASE WHEN is_valid THEN transaction_id END AS transaction_id,
       CASE WHEN outcome IN ('accepted', 'schema_error') THEN outcome ELSE 'integrity_error' END AS outcome,
       (SELECT count(*) FROM flagged_message_records f WHERE f.turn = m.turn AND f.is_valid)::INTEGER AS violations
FROM judged_message_records m
