-- uses: cell_checks(warehouse_cells), warehouse_rows
SELECT * FROM cell_checks_warehouse_cells
UNION ALL SELECT 'transactions', 'amount', 'expression_is_true', count(*) FROM warehouse_rows WHERE amount <= 0
UNION ALL SELECT 'transactions', 'receiver_id', 'expression_is_true', count(*)
FROM warehouse_rows WHERE receiver_id = sender_id
