-- The error log as records to validate.
SELECT *, error_id AS turn, false AS has_surplus FROM transaction_errors
