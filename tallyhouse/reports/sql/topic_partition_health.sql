-- uses: stream_decode_messages
SELECT topic, partition_id, count(*) AS messages,
       max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets,
       count(*) FILTER (NOT is_valid) AS invalid_messages,
       count(*) FILTER (epoch_us(broker_time) > epoch_us(tx_time + INTERVAL 1 HOUR)) AS late_messages,
       count(*) FILTER (epoch_us(broker_time) < epoch_us(tx_time)) AS early_messages,
       make_timestamp(max(epoch_us(broker_time))) AS last_arrival
FROM stream_decode_messages JOIN topic_messages USING (topic, partition_id, msg_offset)
GROUP BY topic, partition_id
