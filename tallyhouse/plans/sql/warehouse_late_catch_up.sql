-- uses: incremental_runs
SELECT transaction_id, transaction_datetime, amount, load_id, run_no AS first_seen_run, mark AS high_water_mark
FROM incremental_runs
WHERE transaction_datetime <= mark
