-- uses: amount_rule
SELECT currency, threshold,
       count(*) FILTER (amount > threshold) AS flagged,
       count(DISTINCT sender_id) FILTER (amount > threshold) AS senders,
       flagged / count(*) AS flagged_share
FROM (
    SELECT *, (unnest([0.25, 0.5, 1, 2, 4]::DECIMAL(3, 2)[]) * (SELECT threshold FROM amount_rule))::DECIMAL(38, 2)
                  AS threshold
    FROM staged_transactions
)
GROUP BY currency, threshold
