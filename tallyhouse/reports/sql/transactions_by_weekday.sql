-- uses: labelled
SELECT day_name, count(*) AS tx_count, (row_number() OVER (ORDER BY count(*) DESC, day_name))::INTEGER AS place
FROM labelled
GROUP BY day_name
