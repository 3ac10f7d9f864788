-- uses: labelled
SELECT sender, count(*) AS tx_count, (row_number() OVER (ORDER BY count(*) DESC, sender))::INTEGER AS place
FROM labelled
GROUP BY sender
QUALIFY place <= 10000
