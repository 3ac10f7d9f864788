-- The currency dimension.
SELECT currency_id AS currency_key, currency_code, currency_name FROM currencies UNION ALL SELECT -1, 'N/A', 'N/A'
