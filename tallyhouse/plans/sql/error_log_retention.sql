-- uses: validated(logged_rejects)
SELECT error_id, load_id,
       CASE WHEN NOT is_expired THEN raw_transaction_id END AS raw_transaction_id,
       CASE WHEN NOT is_expired THEN raw_sender_id END AS raw_sender_id,
       CASE WHEN NOT is_expired THEN raw_receiver_id END AS raw_receiver_id,
       CASE WHEN NOT is_expired THEN raw_amount END AS raw_amount,
       CASE WHEN NOT is_expired THEN raw_currency END AS raw_currency,
       CASE WHEN NOT is_expired THEN raw_timestamp END AS raw_timestamp,
       CASE WHEN NOT is_expired THEN raw_status END AS raw_status,
       error_type, CASE WHEN is_expired THEN 'expired: ' || causes ELSE error_text END AS error_text, is_expired
FROM (
    SELECT e.*, CASE WHEN is_valid THEN coalesce(error_type, 'N/A') ELSE faults END AS causes,
           coalesce(make_timestamp(epoch_us(coalesce(e.created_at, l.start_time)))
                    < TIMESTAMP '2025-03-15 12:00:00' - INTERVAL 90 DAYS, false) AS is_expired
    FROM validated_logged_rejects e LEFT JOIN loading_processes l ON l.load_id = e.load_id
)
