-- uses: transfers
SELECT grain, date_trunc(grain, tx_date)::DATE AS period_start, count(*) AS tx_count
FROM (SELECT tx_date, unnest(['day', 'week', 'month']) AS grain FROM transfers)
GROUP BY ALL
