-- A template: a row for each built-in rule that a row of the relation breaks.
-- uses: rule_settings
SELECT t.*, r.rule_type, r.violation_severity,
       CASE r.rule_type WHEN 'amount_threshold' THEN 'Amount ' || t.amount || ' exceeds threshold ' || r.threshold
                        ELSE 'Sender ' || t.sender_id || ' is blacklisted' END AS violation_reason
FROM $input t JOIN rule_settings r
  ON r.rule_type = 'amount_threshold' AND t.amount > r.threshold::DECIMAL(38, 8)
  OR r.rule_type = 'sender_blacklist' AND list_contains(r.blacklist, t.sender_id)
