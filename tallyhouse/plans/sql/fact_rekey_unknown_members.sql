-- uses: fact_transaction_full, extended_members
SELECT f.* REPLACE (coalesce(s.member_id, -1) AS sender_key, coalesce(r.member_id, -1) AS receiver_key,
                    coalesce(c.member_id, -1) AS currency_key),
       concat_ws(',', CASE WHEN s.member_id <> f.sender_key THEN 'sender_key' END,
                      CASE WHEN r.member_id <> f.receiver_key THEN 'receiver_key' END,
                      CASE WHEN c.member_id <> f.currency_key THEN 'currency_key' END) AS rekeyed
FROM fact_transaction_full f
JOIN staged_transactions t ON t.transaction_id = f.transaction_id
LEFT JOIN extended_members s ON s.table_name = 'late_users' AND s.member_id = t.sender_id
LEFT JOIN extended_members r ON r.table_name = 'late_users' AND r.member_id = t.receiver_id
LEFT JOIN extended_members c ON c.code = t.currency
