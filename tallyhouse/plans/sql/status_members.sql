-- The status dimension.
-- uses: statuses
SELECT transaction_status_id AS transaction_status_key, transaction_status FROM statuses UNION ALL SELECT -1, 'N/A'
