-- uses: labelled
SELECT transaction_id, tx_date, day_name, currency_code, currency_name, transaction_status, amount FROM labelled
