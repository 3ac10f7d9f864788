WITH described AS (
    SELECT l.*, make_timestamp(epoch_us(start_time))::DATE AS load_date,
           coalesce(s.source_system_name, 'N/A') AS source_system_name,
           (SELECT count(*) FROM staged_transactions t
            WHERE t.load_id = l.load_id AND epoch_us(l.start_time) - epoch_us(t.tx_time) > 86400000000) AS late
    FROM loading_processes l LEFT JOIN source_systems s ON s.source_system_id = l.source_system_id
)
SELECT load_date, source_system_name, count(*) AS loads,
       count(*) FILTER (process_status = 'in_progress') AS unfinished_loads,
       count(*) FILTER (process_status = 'rejected_errors_detected') AS rejected_loads,
       sum(rejected_rows) FILTER (total_rows IS NOT NULL)
           / nullif(sum(total_rows) FILTER (rejected_rows IS NOT NULL), 0)
           AS rejection_rate,
       list_sort(list(duration_seconds), 'ASC', 'NULLS LAST')[(95 * count(duration_seconds) + 99) // 100]
           AS p95_duration,
       sum(late)::BIGINT AS late_rows
FROM described
GROUP BY load_date, source_system_name
