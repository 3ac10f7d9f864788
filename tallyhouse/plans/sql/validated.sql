-- A template: the typed fields and the faults of the records in the relation that it is applied to.
WITH parts AS (
    SELECT *,
           regexp_extract(raw_amount, '^ *\+?([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))? *$',
                          ['whole', 'fraction', 'power']) AS n,
           regexp_extract(
               raw_timestamp,
               '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?'
               || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
               ['ymd', 'hm', 'sec', 'frac', 'sign', 'zone_h', 'zone_m']) AS t,
           CASE WHEN regexp_full_match(raw_timestamp, '\d{1,13}') THEN raw_timestamp::BIGINT END AS epoch_number
    FROM $input
), digits AS (
    SELECT *,
           trim(n.whole || n.fraction, '0') AS significant,
           TRY_CAST(coalesce(nullif(n.power, ''), '0') AS INTEGER)::BIGINT
               + length(n.whole) - length(rtrim(n.whole || n.fraction, '0')) + 2 AS zeros_in_cents
    FROM parts
), typed AS (
    SELECT * EXCLUDE (n, t, epoch_number, significant, zeros_in_cents),
           CASE WHEN regexp_full_match(raw_transaction_id, 'tx[0-9]+') THEN raw_transaction_id END AS transaction_id,
           nullif(TRY_CAST(regexp_extract(raw_sender_id, '^ *\+?([0-9]+)(\.0+)? *$', 1) AS BIGINT), 0) AS sender_id,
           nullif(TRY_CAST(regexp_extract(raw_receiver_id, '^ *\+?([0-9]+)(\.0+)? *$', 1) AS BIGINT), 0) AS receiver_id,
           CASE WHEN significant <> '' AND zeros_in_cents BETWEEN 0 AND 18 - length(significant)
                THEN ((significant || repeat('0', zeros_in_cents))::DECIMAL(20, 0) * 0.01)::DECIMAL(18, 2) END
                    AS amount,
           CASE WHEN raw_currency IN ('HKD', 'PHP', 'USD', 'EUR', 'GBP') THEN raw_currency END AS currency,
           CASE WHEN epoch_number > 20000000000 THEN make_timestamp(epoch_number * 1000)
                WHEN epoch_number >= 0 THEN make_timestamp(epoch_number * 1000000)
                WHEN t.ymd >= '0001' THEN
                    TRY_CAST(t.ymd || ' ' || coalesce(nullif(t.hm, ''), '00:00') || ':' || lpad(t.sec, 2, '0')
                             || '.' || rpad(t.frac, 6, '0') AS TIMESTAMP)
                    - to_minutes((t.sign || '0' || t.zone_h)::INTEGER * 60 + (t.sign || '0' || t.zone_m)::INTEGER)
           END AS tx_time,
           CASE WHEN raw_status IN ('pending', 'completed', 'failed') THEN raw_status END AS tx_status
    FROM digits
), judged AS (
    SELECT *, coalesce(
        nullif(concat_ws(',',
            CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
            CASE WHEN sender_id IS NULL THEN 'sender_id' END,
            CASE WHEN receiver_id IS NULL THEN 'receiver_id' END,
            CASE WHEN amount IS NULL THEN 'amount' END,
            CASE WHEN currency IS NULL THEN 'currency' END,
            CASE WHEN tx_time IS NULL THEN 'timestamp' END,
            CASE WHEN tx_status IS NULL THEN 'status' END,
            CASE WHEN has_surplus THEN 'surplus' END), ''),
        CASE WHEN sender_id = receiver_id THEN 'same_party' ELSE '' END) AS faults
    FROM typed
)
SELECT *, faults = '' AS is_valid FROM judged
