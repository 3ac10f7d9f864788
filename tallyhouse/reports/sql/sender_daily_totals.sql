-- uses: labelled
SELECT tx_date, sender, currency_code, sum(amount) AS total_amount, count(*) AS tx_count FROM labelled GROUP BY ALL
