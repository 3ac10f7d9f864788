-- uses: broker_samples
SELECT topic, sum(reading) AS total_messages, count(*) AS series_count, make_timestamp(max(micros)) AS last_sampled_at
FROM (
    SELECT * FROM broker_samples
    WHERE topic <> '' AND metric = 'kafka_server_brokertopicmetrics_messagesin_total'
    QUALIFY row_number() OVER (PARTITION BY instance_name, topic, gc ORDER BY micros DESC) = 1
)
GROUP BY topic
