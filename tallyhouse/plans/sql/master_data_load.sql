WITH counted AS (
    SELECT 'app_users' AS table_name, count(*) AS offered_rows,
           count(*) FILTER (length(first_name) > 50 OR length(last_name) > 50 OR sex NOT IN ('M', 'F')) AS rejected_rows
    FROM app_users
    UNION ALL SELECT 'currencies', count(*), count(*) FILTER (length(currency_code) > 3 OR length(currency_name) > 50)
    FROM currencies
    UNION ALL SELECT 'source_systems', count(*), count(*) FILTER (length(source_system_name) > 50) FROM source_systems
    UNION ALL SELECT 'validation_rules', count(*), count(*) FILTER (
        length(rule_type) > 50 OR length(rule_description) > 300 OR NOT json_valid(params)
        OR violation_severity NOT IN ('low', 'medium', 'high', 'critical'))
    FROM validation_rules
    UNION ALL SELECT 'transaction_statuses', 3, 0
)
SELECT table_name, offered_rows, offered_rows - rejected_rows AS stored_rows, rejected_rows FROM counted
