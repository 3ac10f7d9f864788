SELECT party_role, user_id, count(*) AS estimated_count
FROM (
    SELECT unnest(['sender', 'receiver']) AS party_role, unnest([sender_id, receiver_id]) AS user_id
    FROM staged_transactions
)
GROUP BY party_role, user_id
HAVING 500 * count(*) >= (SELECT count(*) FROM staged_transactions)
