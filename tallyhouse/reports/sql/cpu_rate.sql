-- uses: series_rates
SELECT instance_name, eval_time, sum(rate) AS cpu_rate
FROM series_rates
WHERE metric = 'process_cpu_seconds_total'
GROUP BY ALL
