-- uses: view_transactions
SELECT transaction_date, sender, violation_severity
FROM suspicious_transactions JOIN view_transactions USING (transaction_id)
WHERE sender IS NOT NULL
