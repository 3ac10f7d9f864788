-- The cells of the mart's checked columns.
-- uses: cells(fact_transaction_full), cells(dim_user), cells(dim_calendar)
-- uses: cells(currency_members), cells(status_members)
SELECT 'fact_transaction' AS table_name, * FROM cells_fact_transaction_full WHERE column_name <> 'transaction_id'
UNION ALL SELECT 'dim_user', * FROM cells_dim_user WHERE column_name NOT LIKE 'age%'
UNION ALL SELECT 'dim_calendar', * FROM cells_dim_calendar WHERE column_name <> 'fact_rows'
UNION ALL SELECT 'dim_currency', * FROM cells_currency_members
UNION ALL SELECT 'dim_transaction_status', * FROM cells_status_members
