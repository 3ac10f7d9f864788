-- uses: statuses
SELECT 'users' AS list_name, user_id::VARCHAR AS entry_id, first_name AS entry_name, last_name AS detail, date_of_birth,
       sex
FROM app_users
UNION ALL BY NAME
SELECT 'currencies' AS list_name, currency_id::VARCHAR AS entry_id, currency_code AS entry_name, currency_name AS detail
FROM currencies
UNION ALL BY NAME
SELECT 'rules' AS list_name, rule_id::VARCHAR AS entry_id, rule_type AS entry_name, rule_description AS detail, params,
       violation_severity, active, make_timestamp(epoch_us(created_at)) AS created_at,
       make_timestamp(epoch_us(updated_at)) AS updated_at
FROM validation_rules
UNION ALL BY NAME
SELECT 'source_systems' AS list_name, source_system_id::VARCHAR AS entry_id, source_system_name AS entry_name,
       make_timestamp(epoch_us(created_at)) AS created_at
FROM source_systems
UNION ALL BY NAME
SELECT 'statuses' AS list_name, transaction_status_id::VARCHAR AS entry_id, transaction_status AS entry_name
FROM statuses
