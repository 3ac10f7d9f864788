-- uses: flagged(transfers)
WITH earlier AS (
    SELECT transaction_id,
           CASE WHEN violation_reason LIKE 'Amount %' THEN 'amount_threshold' ELSE 'sender_blacklist' END AS rule_type,
           count(*) AS flags
    FROM suspicious_transactions
    WHERE left(violation_reason, 7) IN ('Amount ', 'Sender ')
      AND transaction_id IN (SELECT transaction_id FROM transfers)
    GROUP BY ALL
)
SELECT transaction_id, rule_type,
       CASE WHEN flags IS NULL THEN 'new' WHEN violation_severity IS NULL THEN 'cleared' ELSE 'confirmed' END
           AS finding,
       coalesce(flags, 0) AS earlier_flags, violation_severity
FROM flagged_transfers FULL JOIN earlier USING (transaction_id, rule_type)
