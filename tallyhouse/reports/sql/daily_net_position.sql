-- uses: transfers
WITH daily AS (
    SELECT user_id, currency, transaction_date, sum(sent) AS sent, sum(received) AS received
    FROM (
        SELECT *, sender_id AS user_id, amount AS sent, 0 AS received FROM transfers
        UNION ALL SELECT *, receiver_id, 0, amount FROM transfers
    )
    WHERE tx_status = 'completed'
    GROUP BY ALL
)
SELECT *, sum(received - sent) OVER (PARTITION BY user_id, currency ORDER BY transaction_date) AS net_position
FROM daily
