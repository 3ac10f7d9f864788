-- uses: view_transactions
SELECT *, row_number() OVER (PARTITION BY filter_name ORDER BY option_value) AS place
FROM (
    SELECT DISTINCT unnest(['date', 'status', 'currency', 'sender', 'receiver']) AS filter_name,
                    unnest([transaction_date::VARCHAR, status, currency, sender, receiver]) AS option_value
    FROM view_transactions
)
WHERE option_value IS NOT NULL
