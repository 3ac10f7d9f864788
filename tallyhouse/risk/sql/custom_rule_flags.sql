-- uses: flagged(transfers), rule_settings
SELECT transaction_id, rule_type, violation_severity, violation_reason
FROM flagged_transfers
WHERE rule_type IN (SELECT rule_type FROM rule_settings WHERE active)
UNION ALL
SELECT transaction_id, rule_type, violation_severity,
       'Amount ' || amount || ' is a multiple of ' || rtrim(rtrim(multiple::VARCHAR, '0'), '.')
FROM transfers JOIN rule_settings ON rule_type = 'round_amount' AND active AND multiple > 0 AND amount % multiple = 0
UNION ALL
SELECT transaction_id, rule_type, violation_severity, 'Receiver ' || receiver_id || ' is blacklisted'
FROM transfers JOIN rule_settings
  ON rule_type = 'receiver_blacklist' AND active AND list_contains(blacklist, receiver_id)
