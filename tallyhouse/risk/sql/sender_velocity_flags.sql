-- uses: transfers
SELECT transaction_id, sender_id, tx_time, currency,
       count(*) OVER (PARTITION BY sender_id ORDER BY epoch_us(tx_time) RANGE 3599999999 PRECEDING) AS recent_count,
       sum(amount) OVER (PARTITION BY sender_id, currency ORDER BY epoch_us(tx_time) RANGE 3599999999 PRECEDING)
           AS recent_amount
FROM transfers
QUALIFY recent_count >= 5
