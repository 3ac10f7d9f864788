-- uses: view_violations
SELECT transaction_date, sender, count(*) AS violations FROM view_violations GROUP BY ALL
