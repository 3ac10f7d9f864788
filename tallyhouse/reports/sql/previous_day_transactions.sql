-- uses: view_transactions
SELECT *, (row_number() OVER (ORDER BY transaction_datetime DESC, transaction_id) + 49) // 50 AS page_no
FROM view_transactions
WHERE transaction_date = DATE '2025-03-14'
