-- uses: cell_checks(mart_cells), fact_transaction_full
SELECT * FROM cell_checks_mart_cells
UNION ALL SELECT 'fact_transaction', 'amount', 'expression_is_true', count(*)
FROM fact_transaction_full WHERE amount <= 0
UNION ALL SELECT 'fact_transaction', 'receiver_key', 'expression_is_true', count(*)
FROM fact_transaction_full WHERE receiver_key = sender_key
UNION ALL SELECT f.table_name, f.column_name, 'relationships', count(f.cell) - count(d.cell)
FROM mart_cells f
LEFT JOIN (SELECT DISTINCT column_name, cell FROM mart_cells WHERE table_name <> 'fact_transaction') d
  ON d.column_name = regexp_replace(f.column_name, 'sender|receiver', 'user') AND d.cell = f.cell
WHERE f.table_name = 'fact_transaction' AND f.column_name LIKE '%key'
GROUP BY f.table_name, f.column_name
