WITH ids AS (
    SELECT load_id FROM loading_processes UNION SELECT load_id FROM staged_transactions
    UNION SELECT load_id FROM transaction_errors UNION SELECT load_id FROM suspicious_transactions
), found AS (
    SELECT load_id,
           (SELECT count(*) FROM staged_transactions t WHERE t.load_id = ids.load_id) AS stored_rows,
           (SELECT count(*) FROM transaction_errors t WHERE t.load_id = ids.load_id) AS error_rows,
           (SELECT count(*) FROM suspicious_transactions t WHERE t.load_id = ids.load_id) AS flag_rows
    FROM ids
    WHERE load_id IS NOT NULL
)
SELECT found.*, approved_rows, rejected_rows, suspicious_cases,
       CASE WHEN l.load_id IS NULL THEN 'unaudited'
            WHEN process_status = 'in_progress' THEN 'unfinished'
            WHEN process_status = 'rejected_errors_detected' AND stored_rows = 0 AND flag_rows = 0 THEN 'ok'
            WHEN process_status <> 'rejected_errors_detected' AND stored_rows = approved_rows
                 AND error_rows = rejected_rows AND flag_rows = suspicious_cases THEN 'ok'
            ELSE 'mismatch' END AS verdict
FROM found LEFT JOIN loading_processes l ON l.load_id = found.load_id
