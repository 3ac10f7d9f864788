-- uses: transfers
SELECT tx_date, count(*) AS tx_count, (dense_rank() OVER (ORDER BY count(*) DESC))::INTEGER AS count_rank
FROM transfers
GROUP BY tx_date
QUALIFY count_rank <= 5
