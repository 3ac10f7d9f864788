-- uses: judged(retried_records), flagged(retried_records)
SELECT error_id, outcome,
       CASE WHEN is_valid THEN transaction_id END AS transaction_id,
       CASE WHEN is_valid THEN amount END AS amount,
       (SELECT count(*) FROM flagged_retried_records f WHERE f.error_id = r.error_id AND f.is_valid)::INTEGER
           AS violations
FROM judged_retried_records r
