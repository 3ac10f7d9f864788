SELECT s.flag_id::VARCHAR AS flag_id, load_id::VARCHAR AS load_id, transaction_id, violation_reason, violation_severity,
       make_timestamp(epoch_us(created_at)) AS created_at,
       (row_number() OVER (ORDER BY s.flag_id) + 999) // 1000 AS page_no
FROM suspicious_transactions s
