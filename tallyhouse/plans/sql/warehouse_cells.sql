-- The cells of the warehouse's checked columns.
-- uses: cells(warehouse_rows), cells(app_users), cells(currencies), cells(statuses), cells(calendar_days)
SELECT 'transactions' AS table_name, * FROM cells_warehouse_rows
WHERE column_name NOT IN ('transaction_id', 'tx_id', 'load_id')
UNION ALL SELECT 'users', * FROM cells_app_users
UNION ALL SELECT 'currencies', * FROM cells_currencies
UNION ALL SELECT 'transaction_statuses', * FROM cells_statuses
UNION ALL SELECT 'calendar', * FROM cells_calendar_days
