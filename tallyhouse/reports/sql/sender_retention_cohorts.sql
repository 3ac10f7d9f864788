-- uses: transfers
WITH payments AS (
    SELECT sender_id, date_trunc('week', tx_time)::DATE AS week, min(week) OVER (PARTITION BY sender_id) AS cohort_week
    FROM transfers
    WHERE tx_status = 'completed' AND tx_time BETWEEN TIMESTAMP '2023-01-01' AND TIMESTAMP '2025-03-15 12:00:00'
), grid AS (
    SELECT cohort_week, count(DISTINCT sender_id) AS cohort_size,
           unnest(generate_series(0, (DATE '2025-03-10' - cohort_week) // 7))::INT AS week_no
    FROM payments
    GROUP BY cohort_week
)
SELECT g.cohort_week, week_no, cohort_size, count(DISTINCT sender_id) AS active_senders, count(sender_id) AS tx_count,
       active_senders / cohort_size AS retention
FROM grid g LEFT JOIN payments p ON p.cohort_week = g.cohort_week AND p.week = g.cohort_week + 7 * week_no
GROUP BY g.cohort_week, week_no, cohort_size
