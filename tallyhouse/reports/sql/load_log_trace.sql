WITH events AS (
    SELECT *, log_level IN ('ERROR', 'CRITICAL') AS is_error,
           try_cast(regexp_extract(message, '^\[load_id=([0-9]{1,18})\]', 1) AS BIGINT) AS tagged,
           list_filter(regexp_extract_all(message, '[A-Za-z0-9]+'),
                       lambda w: regexp_full_match(w, 'tx[0-9]+'))[1] AS named
    FROM (SELECT DISTINCT * FROM app_logs)
), traced AS (
    SELECT e.*, coalesce(tagged, t.load_id, -1) AS load_id
    FROM events e LEFT JOIN staged_transactions t ON t.transaction_id = e.named
)
SELECT load_id, process_status, count(*) AS event_count, count(*) FILTER (is_error) AS error_count,
       min(logged_at) AT TIME ZONE 'UTC' AS first_event_at, max(logged_at) AT TIME ZONE 'UTC' AS last_event_at,
       last(message ORDER BY logged_at, message) FILTER (is_error) AS last_error
FROM traced LEFT JOIN loading_processes USING (load_id)
GROUP BY ALL
