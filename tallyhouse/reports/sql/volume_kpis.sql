-- uses: transfers
WITH periods AS (
    SELECT 'all' AS period, count(*) AS tx_count, min(tx_date) AS first_date, max(tx_date) AS last_date FROM transfers
    UNION ALL
    SELECT 'last_month', count(*), min(tx_date), max(tx_date)
    FROM transfers WHERE tx_date >= DATE '2025-02-15' AND tx_date < DATE '2025-03-15'
)
SELECT *, tx_count // nullif(last_date - first_date, 0) AS avg_per_day FROM periods
