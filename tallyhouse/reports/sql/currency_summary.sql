-- uses: labelled
SELECT currency_code, count(*) AS tx_count, sum(amount) AS total_amount, count(*) / sum(count(*)) OVER () AS count_share
FROM labelled
GROUP BY currency_code
