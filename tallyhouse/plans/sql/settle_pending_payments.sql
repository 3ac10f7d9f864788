-- uses: pending_payment_followup, statuses
SELECT transaction_id, stored_status, stored_status AS warehouse_status,
       coalesce(transaction_status_id, -1) AS transaction_status_key
FROM (
    SELECT transaction_id, if(finding IN ('completed', 'failed'), finding, tx_status) AS stored_status
    FROM staged_transactions LEFT JOIN pending_payment_followup USING (transaction_id)
)
LEFT JOIN statuses ON transaction_status = stored_status
