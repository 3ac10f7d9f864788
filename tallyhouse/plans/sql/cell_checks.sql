-- A template: the failures of the checks that look at one column, from the cells of a layer's checked columns.
WITH counted AS (SELECT table_name, column_name, cell, count(*) AS uses FROM $input GROUP BY ALL),
accepted AS (
    SELECT unnest(['day_name', 'day_name_abbr', 'month_number', 'month_name', 'month_name_abbr', 'quarter_number',
                   'quarter_name']) AS column_name,
           unnest([dayname(d), dayname(d)[:3], month(d)::VARCHAR, monthname(d), monthname(d)[:3], quarter(d)::VARCHAR,
                   'Q' || quarter(d)]) AS cell
    FROM range(TIMESTAMP '2001-01-01', TIMESTAMP '2002-01-01', INTERVAL 1 DAY) AS one_year(d)
)
SELECT table_name, column_name, 'not_null' AS check_name,
       coalesce(sum(uses) FILTER (cell IS NULL), 0)::BIGINT AS failures
FROM counted
GROUP BY table_name, column_name
UNION ALL
SELECT table_name, column_name, 'unique', count(cell) FILTER (uses > 1)
FROM counted
WHERE table_name IN ('currencies', 'transaction_statuses', 'dim_currency', 'dim_transaction_status')
   OR table_name <> 'fact_transaction' AND column_name IN ('user_id', 'user_key', 'date_id', 'date_key', 'date_number')
GROUP BY table_name, column_name
UNION ALL
SELECT table_name, column_name, 'accepted_values',
       count(cell) FILTER (NOT list_contains(allowed, cell) AND (table_name = 'calendar' OR cell NOT IN ('N/A', '-1')))
FROM counted JOIN (SELECT column_name, list(DISTINCT cell) AS allowed FROM accepted GROUP BY ALL) USING (column_name)
GROUP BY table_name, column_name
