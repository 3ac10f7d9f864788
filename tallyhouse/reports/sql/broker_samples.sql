-- The brokers' usable samples, each once, with its time in microseconds.
SELECT DISTINCT metric, instance_name, topic, gc, epoch_us(sampled_at) AS micros, reading
FROM counter_samples
WHERE job_name = 'kafka' AND isfinite(reading)
