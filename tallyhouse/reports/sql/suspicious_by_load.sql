SELECT load_id::VARCHAR AS load_id, count(*) AS violations FROM suspicious_transactions GROUP BY ALL
