-- uses: labelled
SELECT tx_date,
       nullif(count(*) FILTER (transaction_status = 'completed'), 0) AS completed,
       nullif(count(*) FILTER (transaction_status = 'pending'), 0) AS pending,
       nullif(count(*) FILTER (transaction_status = 'failed'), 0) AS failed,
       nullif(count(*) FILTER (transaction_status = 'N/A'), 0) AS unknown_status
FROM labelled
GROUP BY tx_date
