-- The highest load id and row id in the history; new ones continue from there.
SELECT greatest(max(load_id), 0) AS load_id, greatest(max(id), 0) AS row_id
FROM (
    SELECT load_id, load_id AS id FROM loading_processes
    UNION ALL SELECT load_id, tx_id FROM staged_transactions
    UNION ALL SELECT load_id, error_id FROM transaction_errors
    UNION ALL SELECT load_id, flag_id FROM suspicious_transactions
)
