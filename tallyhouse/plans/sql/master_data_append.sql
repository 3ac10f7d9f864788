-- uses: extended_members
SELECT table_name, delivery_id, member_id, outcome, stored_name
FROM (
    SELECT 'late_users' AS table_name, delivery_id, user_id AS member_id, outcome FROM judged_late_users
    UNION ALL SELECT 'late_currencies', delivery_id, currency_id, outcome FROM judged_late_currencies
) LEFT JOIN extended_members USING (table_name, member_id)
