-- uses: incremental_runs
SELECT * EXCLUDE (mark) FROM incremental_runs WHERE mark IS NULL OR transaction_datetime > mark
