-- The flushes that work off all messages, each but the last with a fifth as many valid ones as there are messages.
-- uses: stream_load
WITH numbered AS (
    SELECT *, row_number() OVER arrival AS turn,
           count(*) FILTER (outcome <> 'schema_error') OVER arrival - (outcome <> 'schema_error')::INTEGER AS earlier
    FROM stream_load JOIN topic_messages USING (topic, partition_id, msg_offset)
    WINDOW arrival AS (ORDER BY broker_time, topic, partition_id, msg_offset)
)
SELECT (earlier // (SELECT (count(*) + 4) // 5 FROM topic_messages) + 1)::INTEGER AS flush_no,
       max_by(concat_ws('-', topic, partition_id, msg_offset), turn) AS load_name,
       if(bool_and(outcome = 'accepted'), 'completed_no_errors', 'completed_errors_detected') AS process_status,
       count(*) AS total_rows, count(*) FILTER (outcome = 'accepted') AS approved_rows,
       total_rows - approved_rows AS rejected_rows, sum(violations)::BIGINT AS suspicious_cases,
       approved_rows AS stored_rows
FROM numbered
GROUP BY flush_no
