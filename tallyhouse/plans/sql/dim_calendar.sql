-- uses: calendar_days, transfers
WITH members AS (
    SELECT date_id AS date_key, * EXCLUDE (date_id) FROM calendar_days
    UNION ALL
    SELECT d, -1, t, t, -1, t, t, -1, t, d, d, d, d, d, d, '-1', '-1', -1, t, t, t, t, -1
    FROM (SELECT DATE '1900-01-01' AS d, 'N/A' AS t)
)
SELECT *, (SELECT count(*) FROM transfers WHERE tx_date = date_key) AS fact_rows FROM members
