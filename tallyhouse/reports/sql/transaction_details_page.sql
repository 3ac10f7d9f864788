-- uses: view_transactions
SELECT row_number() OVER (ORDER BY transaction_datetime DESC, transaction_id) AS place, *,
       count(*) OVER () AS total_matches
FROM view_transactions
WHERE transaction_date BETWEEN DATE '2025-01-01' AND DATE '2025-02-28'
  AND status IN ('completed', 'pending') AND currency IN ('PHP', 'HKD') AND amount BETWEEN 100 AND 9000
QUALIFY place BETWEEN 101 AND 150
