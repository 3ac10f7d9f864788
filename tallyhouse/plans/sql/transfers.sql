-- The stored transactions with their time in UTC, their date and the calendar day that reports put them on.
SELECT *,
       CASE WHEN year(transaction_date) BETWEEN 2023 AND 2030 THEN transaction_date ELSE DATE '1900-01-01' END
           AS tx_date
FROM (
    SELECT * REPLACE (make_timestamp(epoch_us(tx_time)) AS tx_time),
           make_timestamp(epoch_us(tx_time))::DATE AS transaction_date
    FROM staged_transactions
)
