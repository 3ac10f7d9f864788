WITH events AS (SELECT date_trunc('hour', make_timestamp(epoch_us(logged_at))) AS bucket FROM app_logs),
axis AS (SELECT unnest(generate_series(min(bucket), max(bucket), INTERVAL 1 HOUR)) AS bucket_start FROM events)
SELECT bucket_start, count(bucket) AS event_count
FROM axis LEFT JOIN events ON bucket = bucket_start
GROUP BY bucket_start
