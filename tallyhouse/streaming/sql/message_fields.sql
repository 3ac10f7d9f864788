-- The text of each message's top-level fields. Numbers are taken from the tokens, so that they keep every digit.
WITH objects AS (
    SELECT *, row_number() OVER (ORDER BY broker_time, topic, partition_id, msg_offset) AS turn,
           coalesce(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), false) AS is_object
    FROM topic_messages
), tokenised AS (
    SELECT turn, regexp_extract_all(payload, '"(?:[^"\\]|\\.)*"|[{}\[\]:,]|[^\s"{}\[\]:,]+') AS tokens
    FROM objects
    WHERE is_object
), placed AS (
    SELECT turn, token, lag(token) OVER in_order AS previous, lead(token) OVER in_order AS following_token,
           sum((token IN ('{', '['))::INTEGER - (token IN ('}', ']'))::INTEGER) OVER in_order AS depth
    FROM (SELECT turn, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no FROM tokenised)
    WINDOW in_order AS (PARTITION BY turn ORDER BY token_no)
), members AS (
    SELECT turn, json_extract_string(previous, '$') AS field,
           CASE WHEN following_token LIKE '"%' THEN json_extract_string(following_token, '$')
                WHEN regexp_matches(following_token, '^-?[0-9]') THEN following_token END AS content
    FROM placed
    WHERE token = ':' AND depth = 1
)
SELECT topic, partition_id, msg_offset, payload, turn, is_object, false AS has_surplus,
       min(content) FILTER (field = 'transaction_id') AS raw_transaction_id,
       min(content) FILTER (field = 'sender_id') AS raw_sender_id,
       min(content) FILTER (field = 'receiver_id') AS raw_receiver_id,
       min(content) FILTER (field = 'amount') AS raw_amount,
       min(content) FILTER (field = 'currency') AS raw_currency,
       min(content) FILTER (field = 'timestamp') AS raw_timestamp,
       min(content) FILTER (field = 'status') AS raw_status
FROM objects LEFT JOIN members USING (turn)
GROUP BY topic, partition_id, msg_offset, payload, turn, is_object
