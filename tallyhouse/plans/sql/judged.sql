-- A template: the outcome of each validated record, were they stored one after the other in the order of `turn`.
WITH alone AS (
    SELECT *, CASE WHEN NOT is_valid THEN 'schema_error'
                   WHEN length(transaction_id) > 50 THEN 'id_too_long'
                   WHEN sender_id NOT IN (SELECT user_id FROM app_users) THEN 'unknown_sender'
                   WHEN receiver_id NOT IN (SELECT user_id FROM app_users) THEN 'unknown_receiver'
                   WHEN transaction_id IN (SELECT transaction_id FROM staged_transactions) THEN 'already_stored'
              END AS refusal
    FROM $input
)
SELECT *, CASE WHEN refusal IS NOT NULL THEN refusal
               WHEN row_number() OVER (PARTITION BY transaction_id, refusal ORDER BY turn) > 1 THEN 'duplicate'
               ELSE 'accepted' END AS outcome
FROM alone
