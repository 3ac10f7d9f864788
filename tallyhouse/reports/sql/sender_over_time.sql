-- uses: labelled
SELECT tx_date, sender, count(*) AS tx_count FROM labelled GROUP BY ALL
