-- The rows of each table after a first refresh, one with the late users and one with the late currencies too.
-- uses: extended_members, calendar_days
WITH sizes AS (
    SELECT refresh_no, unnest([
        {'dwh': 'transactions', 'dm': 'fact_transaction', 'size': (SELECT count(*) FROM staged_transactions)},
        {'dwh': 'calendar', 'dm': 'dim_calendar', 'size': (SELECT count(*) FROM calendar_days)},
        {'dwh': 'transaction_statuses', 'dm': 'dim_transaction_status', 'size': 3},
        {'dwh': 'users', 'dm': 'dim_user', 'size': if(refresh_no < 2, (SELECT count(*) FROM app_users),
            (SELECT count(*) FROM extended_members WHERE table_name = 'late_users'))},
        {'dwh': 'currencies', 'dm': 'dim_currency', 'size': if(refresh_no < 3, (SELECT count(*) FROM currencies),
            (SELECT count(*) FROM extended_members WHERE table_name = 'late_currencies'))}
    ], recursive := true)
    FROM (VALUES (1), (2), (3)) refreshes (refresh_no)
)
SELECT refresh_no, layer, table_name, size + starts_with(table_name, 'dim_')::INTEGER AS row_count,
       row_count AS rows_on_disk
FROM sizes UNPIVOT (table_name FOR layer IN (dwh, dm))
