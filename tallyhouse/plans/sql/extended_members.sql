-- The users and currencies once the late ones have been taken in.
-- uses: judged_late_users, judged_late_currencies
SELECT 'late_users' AS table_name, user_id AS member_id, NULL AS code, last_name AS stored_name FROM app_users
UNION ALL SELECT 'late_users', user_id, NULL, last_name FROM judged_late_users WHERE outcome = 'accepted'
UNION ALL SELECT 'late_currencies', currency_id, currency_code, currency_name FROM currencies
UNION ALL SELECT 'late_currencies', currency_id, currency_code, currency_name
FROM judged_late_currencies WHERE outcome = 'accepted'
