WITH split AS (
    SELECT file_name,
           row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS line_number,
           [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM csv_lines
    WHERE line_text <> ''
), bound AS (
    SELECT r.file_name, r.line_number, len(r.cells) > len(h.cells) AS has_surplus,
           [nullif(r.cells[len(h.cells) + 1 - list_position(list_reverse(h.cells), field)], '')
            FOR field IN ['transaction_id', 'sender_id', 'receiver_id', 'amount', 'currency', 'timestamp', 'status']
           ] AS v
    FROM split r JOIN split h ON h.file_name = r.file_name AND h.line_number = 1
    WHERE r.line_number > 1
)
SELECT file_name, line_number, v[1] AS raw_transaction_id, v[2] AS raw_sender_id, v[3] AS raw_receiver_id,
       v[4] AS raw_amount, v[5] AS raw_currency, v[6] AS raw_timestamp, v[7] AS raw_status, has_surplus
FROM bound
