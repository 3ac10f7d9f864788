SELECT l.load_id::VARCHAR AS load_id, (row_number() OVER (ORDER BY l.load_id DESC))::INTEGER AS place,
       source_system_name,
       file_name, load_mode, make_timestamp(epoch_us(start_time)) AS start_time,
       make_timestamp(epoch_us(end_time)) AS end_time, duration_seconds, process_status, total_rows, approved_rows,
       rejected_rows, suspicious_cases
FROM loading_processes l LEFT JOIN source_systems USING (source_system_id)
