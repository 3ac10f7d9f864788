WITH RECURSIVE offers AS (
    SELECT *, coalesce(length(currency_code) <= 3 AND length(currency_name) <= 50, false) AS is_valid,
           row_number() OVER (ORDER BY delivery_id) AS step
    FROM late_currencies
), walk AS (
    SELECT 0::BIGINT AS step, NULL::VARCHAR AS outcome, coalesce(list(currency_id), []) AS ids,
           coalesce(list(currency_code), []) AS codes
    FROM currencies
    UNION ALL
    SELECT o.step,
           CASE WHEN NOT is_valid THEN 'invalid'
                WHEN list_contains(ids, currency_id) THEN 'duplicate_id'
                WHEN list_contains(codes, currency_code) THEN 'duplicate_code'
                ELSE 'accepted' END AS verdict,
           CASE WHEN verdict = 'accepted' THEN list_append(ids, currency_id) ELSE ids END,
           CASE WHEN verdict = 'accepted' THEN list_append(codes, currency_code) ELSE codes END
    FROM walk w JOIN offers o ON o.step = w.step + 1
)
SELECT offers.*, outcome FROM offers JOIN walk USING (step)
