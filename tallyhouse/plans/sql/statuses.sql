-- The statuses that a transfer can have.
SELECT id::BIGINT AS transaction_status_id, label AS transaction_status
FROM (VALUES (1, 'completed'), (2, 'pending'), (3, 'failed')) AS listed(id, label)
