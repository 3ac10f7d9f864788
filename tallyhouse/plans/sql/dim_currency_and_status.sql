-- uses: currency_members, status_members
SELECT 'dim_currency' AS dimension, * FROM currency_members AS m(member_key, member_code, member_name)
UNION ALL SELECT 'dim_transaction_status', *, NULL FROM status_members
