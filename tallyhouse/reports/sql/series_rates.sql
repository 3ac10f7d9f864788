-- The rate of each series at each whole minute: over one minute for CPU, else over five.
-- uses: broker_samples
WITH in_window AS (
    SELECT *, ceil(micros / 60000000)::BIGINT
              + unnest(range(CASE WHEN metric = 'process_cpu_seconds_total' THEN 1 ELSE 5 END)) AS minute_no
    FROM broker_samples
), paired AS (
    SELECT *, lag(reading) OVER (PARTITION BY metric, instance_name, topic, gc, minute_no ORDER BY micros) AS previous
    FROM in_window
)
SELECT metric, instance_name, topic, make_timestamp(minute_no * 60000000) AS eval_time,
       sum(CASE WHEN reading < previous THEN reading ELSE reading - previous END)
           / ((max(micros) - min(micros)) / 1e6) AS rate
FROM paired
GROUP BY metric, instance_name, topic, gc, minute_no
HAVING count(*) >= 2
