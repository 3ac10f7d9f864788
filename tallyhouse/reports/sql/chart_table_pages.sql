-- uses: sender_daily_totals, sender_over_time, violations_per_day
WITH charts AS (
    SELECT 'sender_daily_totals' AS chart, tx_date AS chart_date, sender, currency_code, total_amount,
           tx_count AS item_count
    FROM sender_daily_totals
    UNION ALL SELECT 'sender_over_time', tx_date, sender, NULL, NULL, tx_count FROM sender_over_time
    UNION ALL SELECT 'violations_per_day', transaction_date, sender, NULL, NULL, violations FROM violations_per_day
)
SELECT chart,
       row_number() OVER (
           PARTITION BY chart ORDER BY coalesce(total_amount, item_count) DESC, chart_date, sender, currency_code
       ) AS place,
       (place - 1) // 10 + 1 AS page_no, count(*) OVER (PARTITION BY chart) AS total_rows, * EXCLUDE (chart)
FROM charts
