-- uses: series_rates
SELECT topic, eval_time,
       sum(rate) FILTER (metric = 'kafka_server_brokertopicmetrics_messagesin_total') AS messages_in,
       sum(rate) FILTER (metric = 'kafka_server_brokertopicmetrics_bytesin_total') AS bytes_in,
       sum(rate) FILTER (metric = 'kafka_server_brokertopicmetrics_bytesout_total') AS bytes_out
FROM series_rates
WHERE topic <> ''
GROUP BY topic, eval_time
HAVING coalesce(messages_in, bytes_in, bytes_out) IS NOT NULL
