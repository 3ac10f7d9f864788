-- uses: labelled
WITH kept AS (SELECT *, tx_date::VARCHAR AS day_label FROM labelled WHERE currency_code IN ('PHP', 'HKD'))
SELECT 'total' AS panel, 'all' AS label, count(*) AS tx_count FROM kept
UNION ALL SELECT 'total', 'last_month', count(*) FROM kept WHERE tx_date BETWEEN DATE '2025-02-15' AND DATE '2025-03-14'
UNION ALL SELECT 'total', 'yesterday', count(*) FROM kept WHERE tx_date = DATE '2025-03-14'
UNION ALL SELECT 'day', day_label, count(*) FROM kept GROUP BY 2
UNION ALL SELECT 'weekday', day_name, count(*) FROM kept GROUP BY 2
UNION ALL SELECT 'currency', currency_code, count(*) FROM kept GROUP BY 2
UNION ALL SELECT 'status', transaction_status, count(*) FROM kept GROUP BY 2
UNION ALL SELECT 'day_status', day_label || ' ' || transaction_status, count(*) FROM kept GROUP BY 2
UNION ALL SELECT 'top_days', day_label, count(*)
FROM kept GROUP BY 2 QUALIFY dense_rank() OVER (ORDER BY count(*) DESC) <= 5
