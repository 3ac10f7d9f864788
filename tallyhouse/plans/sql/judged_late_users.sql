WITH checked AS (
    SELECT *, coalesce(length(first_name) <= 50 AND length(last_name) <= 50 AND sex IN ('M', 'F')
                       AND date_of_birth IS NOT NULL, false) AS is_valid
    FROM late_users
)
SELECT *, CASE WHEN NOT is_valid THEN 'invalid'
               WHEN user_id IN (SELECT user_id FROM app_users)
                 OR row_number() OVER (PARTITION BY user_id, is_valid ORDER BY delivery_id) > 1 THEN 'duplicate_id'
               ELSE 'accepted' END AS outcome
FROM checked
