-- uses: validate_records, stream_decode_messages
SELECT channel, origin, count(*) AS records,
       count(*) FILTER (transaction_id IN (SELECT transaction_id FROM staged_transactions)) AS already_stored
FROM (
    SELECT 'file' AS channel, file_name AS origin, transaction_id FROM validate_records WHERE is_valid
    UNION ALL SELECT 'stream', topic || '-' || partition_id, transaction_id FROM stream_decode_messages WHERE is_valid
)
GROUP BY channel, origin
