-- uses: judged(file_records), flag_suspicious, highest_ids
WITH counted AS (
    SELECT f.file_name, count(r.turn) AS total_rows, count(*) FILTER (r.outcome = 'accepted') AS approved_rows
    FROM (SELECT DISTINCT file_name FROM csv_lines) f LEFT JOIN judged_file_records r ON r.file_name = f.file_name
    GROUP BY f.file_name
)
SELECT file_name,
       (SELECT load_id FROM highest_ids) + row_number() OVER (ORDER BY file_name) AS load_id,
       1::BIGINT AS source_system_id,
       'load_valid_report_invalid' AS load_mode,
       CASE WHEN approved_rows < total_rows THEN 'completed_errors_detected' ELSE 'completed_no_errors' END
           AS process_status,
       total_rows, approved_rows, total_rows - approved_rows AS rejected_rows,
       (SELECT count(*) FROM flag_suspicious s WHERE s.file_name = counted.file_name) AS suspicious_cases
FROM counted
