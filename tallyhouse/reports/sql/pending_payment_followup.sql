-- uses: validate_records, stream_decode_messages, retried_records
WITH resends AS (
    SELECT * FROM validate_records
    UNION ALL BY NAME SELECT * FROM stream_decode_messages
    UNION ALL BY NAME SELECT * FROM retried_records
), final AS (
    SELECT transaction_id, sender_id, receiver_id, amount, currency, tx_status AS said
    FROM resends WHERE is_valid AND tx_status IN ('completed', 'failed')
)
SELECT tx_id, transaction_id, amount, currency,
       (greatest(epoch_us(TIMESTAMP '2025-03-15 12:00:00') - epoch_us(tx_time), 0) // 86400000000)::INTEGER
           AS days_pending,
       count(said) AS notices,
       CASE count(DISTINCT said) WHEN 0 THEN 'open' WHEN 1 THEN min(said) ELSE 'conflict' END AS finding
FROM staged_transactions LEFT JOIN final USING (transaction_id, sender_id, receiver_id, amount, currency)
WHERE tx_status = 'pending'
GROUP BY tx_id, transaction_id, amount, currency, tx_time
