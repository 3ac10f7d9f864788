-- The dead letters of a stream load, without their wording and their time of sending.
-- uses: judged(message_records)
SELECT topic AS original_topic, partition_id AS original_partition, msg_offset AS original_offset,
       topic || '.DLQ' AS dead_letter_topic, payload AS message
FROM judged_message_records
WHERE outcome <> 'accepted'
