-- uses: labelled
WITH recent AS (SELECT * FROM labelled WHERE tx_date >= DATE '2025-02-14'),
outgoing AS (
    SELECT CASE WHEN known_sender IS NULL THEN -1 ELSE sender_id END AS user_key, currency_code, sender,
           sum(amount) AS sent
    FROM recent GROUP BY ALL
), incoming AS (
    SELECT CASE WHEN known_receiver IS NULL THEN -1 ELSE receiver_id END AS user_key, currency_code,
           sum(amount) AS received
    FROM recent GROUP BY ALL
)
SELECT user_key, currency_code, sender AS user_name, received - sent AS net_flow
FROM outgoing JOIN incoming USING (user_key, currency_code)
