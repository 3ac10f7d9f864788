-- uses: judged(file_records), csv_load_valid_report_invalid
WITH RECURSIVE flawless AS (
    SELECT file_name, list(transaction_id) AS ids, row_number() OVER (ORDER BY file_name) AS step
    FROM judged_file_records
    GROUP BY file_name
    HAVING count(refusal) = 0 AND count(DISTINCT transaction_id) = count(*)
), walk AS (
    SELECT 0::BIGINT AS step, NULL::VARCHAR AS file_name, false AS passed, []::VARCHAR[] AS taken
    UNION ALL
    SELECT f.step, f.file_name, NOT list_has_any(w.taken, f.ids),
           CASE WHEN list_has_any(w.taken, f.ids) THEN w.taken ELSE w.taken || f.ids END
    FROM walk w JOIN flawless f ON f.step = w.step + 1
), verdicts AS (
    SELECT a.*, coalesce(w.passed, a.total_rows = 0) AS passed,
           (SELECT count(*) FROM judged_file_records r WHERE r.file_name = a.file_name AND NOT r.is_valid) AS invalid
    FROM csv_load_valid_report_invalid a LEFT JOIN walk w ON w.file_name = a.file_name
)
SELECT file_name, load_id, source_system_id, 'all_or_nothing' AS load_mode,
       CASE WHEN passed THEN 'completed_no_errors' ELSE 'rejected_errors_detected' END AS process_status,
       total_rows,
       CASE WHEN passed THEN total_rows ELSE 0 END AS approved_rows,
       CASE WHEN passed THEN 0 WHEN invalid > 0 THEN invalid ELSE total_rows END AS rejected_rows,
       CASE WHEN passed THEN suspicious_cases ELSE -1 END AS suspicious_cases
FROM verdicts
