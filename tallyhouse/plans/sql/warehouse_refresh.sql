-- uses: warehouse_quality_checks, mart_quality_checks, calendar_days
WITH checked AS (
    SELECT 'dwh' AS layer, * FROM warehouse_quality_checks
    UNION ALL SELECT 'dm', * FROM mart_quality_checks WHERE (SELECT sum(failures) FROM warehouse_quality_checks) = 0
), sizes AS (
    SELECT 'transactions' AS in_warehouse, 'fact_transaction' AS in_mart, count(*) AS size FROM staged_transactions
    UNION ALL SELECT 'users', 'dim_user', count(*) FROM app_users
    UNION ALL SELECT 'currencies', 'dim_currency', count(*) FROM currencies
    UNION ALL SELECT 'calendar', 'dim_calendar', count(*) FROM calendar_days
    UNION ALL SELECT 'transaction_statuses', 'dim_transaction_status', 3
)
SELECT layer, table_name, min(size) + starts_with(table_name, 'dim_')::INTEGER AS row_count,
       count(*)::INTEGER AS checks, (count(*) FILTER (failures > 0))::INTEGER AS failed_checks
FROM checked JOIN sizes ON table_name IN (in_warehouse, in_mart)
GROUP BY layer, table_name
