-- The ledger that is restored into starts empty, so being stored today is no obstacle.
-- uses: validated(exported_records), judged(validated_exported_records)
SELECT raw_transaction_id AS transaction_id, outcome, faults
FROM judged_validated_exported_records
WHERE outcome <> 'already_stored'
