-- uses: series_rates
SELECT topic, eval_time, count(*) AS series_count, 60 * avg(rate) AS messages_per_minute
FROM series_rates
WHERE topic <> '' AND metric = 'kafka_server_brokertopicmetrics_messagesin_total'
GROUP BY ALL
