-- Each sender and receiver with completed payments, and their number.
SELECT sender_id AS src, receiver_id AS dst, count(*) AS payments
FROM staged_transactions
WHERE tx_status = 'completed'
GROUP BY ALL
