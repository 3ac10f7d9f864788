-- uses: transfers
WITH flows AS (
    SELECT sender_id, receiver_id, currency, transaction_date, count(*) AS n, sum(amount) AS amount
    FROM transfers
    WHERE tx_status = 'completed'
    GROUP BY ALL
)
SELECT a.sender_id AS user_id, a.receiver_id AS partner_id, a.currency, a.transaction_date, a.n + b.n AS tx_count,
       a.amount AS sent, b.amount AS received
FROM flows a JOIN flows b
  ON b.sender_id = a.receiver_id AND b.receiver_id = a.sender_id
 AND b.currency = a.currency AND b.transaction_date = a.transaction_date
WHERE a.sender_id < a.receiver_id AND 10 * least(a.amount, b.amount) >= 9 * greatest(a.amount, b.amount)
