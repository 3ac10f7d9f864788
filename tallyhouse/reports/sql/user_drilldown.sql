-- uses: view_transactions
WITH sent AS (
    SELECT *, (SELECT count(*) FROM suspicious_transactions s WHERE s.transaction_id = v.transaction_id) AS flags
    FROM view_transactions v
    WHERE sender IS NOT NULL
), chosen AS (
    SELECT 'default' AS selection, min(sender) AS sender FROM sent
    UNION ALL (SELECT 'busiest', sender FROM sent GROUP BY sender ORDER BY count(*) DESC, sender LIMIT 1)
)
SELECT selection, transaction_date, sender, count(*) AS tx_count, sum(flags)::BIGINT AS violations
FROM chosen JOIN sent USING (sender)
GROUP BY ALL
