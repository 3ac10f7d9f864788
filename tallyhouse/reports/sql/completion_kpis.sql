-- uses: transfers
WITH counts AS (
    SELECT count(*) AS n, count(*) FILTER (tx_status = 'completed') AS done,
           count(*) FILTER (tx_date >= DATE '2025-02-14') AS recent,
           count(*) FILTER (tx_date >= DATE '2025-02-14' AND tx_status = 'completed') AS recent_done
    FROM transfers
)
SELECT ((20000 * done + n) // nullif(2 * n, 0) * 0.01)::DECIMAL(5, 2) AS completed_ratio,
       ((20000 * recent_done + recent) // nullif(2 * recent, 0) * 0.01)::DECIMAL(5, 2) AS completed_ratio_30d
FROM counts
