-- uses: transfers, amount_rule
SELECT sender_id, receiver_id, currency, transaction_date, count(*) AS tx_count, sum(amount) AS total_amount,
       min(tx_time) AS first_time, max(tx_time) AS last_time
FROM transfers
WHERE amount <= (SELECT threshold FROM amount_rule)
GROUP BY sender_id, receiver_id, currency, transaction_date
HAVING sum(amount) > (SELECT threshold FROM amount_rule)
