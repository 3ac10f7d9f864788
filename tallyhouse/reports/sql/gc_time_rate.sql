-- uses: series_rates
SELECT instance_name, eval_time, sum(rate) AS gc_rate
FROM series_rates
WHERE metric = 'jvm_gc_collection_seconds_sum'
GROUP BY ALL
