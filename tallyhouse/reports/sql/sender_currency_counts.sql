-- uses: labelled
SELECT sender, currency_code, count(*) AS tx_count FROM labelled GROUP BY ALL
