-- uses: incremental_runs
SELECT run AS run_no,
       CASE WHEN run > 1 THEN coalesce(max(transaction_datetime) FILTER (r.run_no < run), TIMESTAMP '1900-01-01') END
           AS high_water_mark,
       count(*) FILTER (r.run_no = run AND coalesce(transaction_datetime > mark, true)) AS taken_rows,
       count(*) FILTER (transaction_datetime <= mark) AS skipped_late_rows
FROM (VALUES (1), (2), (3)) runs (run) LEFT JOIN incremental_runs r ON r.run_no <= run
GROUP BY run
