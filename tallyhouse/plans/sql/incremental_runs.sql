-- Each warehouse row with the first of three runs that sees it and the mark that this run applies.
-- uses: warehouse_rows
WITH seen AS (
    SELECT w.*, CASE WHEN make_timestamp(epoch_us(l.start_time)) < TIMESTAMP '2025-01-01' THEN 1
                     WHEN make_timestamp(epoch_us(l.start_time)) < TIMESTAMP '2025-03-01' THEN 2 ELSE 3 END AS run_no
    FROM warehouse_rows w LEFT JOIN loading_processes l ON l.load_id = w.load_id
)
SELECT *, CASE WHEN run_no > 1 THEN coalesce(
              (SELECT max(earlier.transaction_datetime) FROM seen earlier WHERE earlier.run_no < seen.run_no),
              TIMESTAMP '1900-01-01') END AS mark
FROM seen
