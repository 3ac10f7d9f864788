WITH counts AS (SELECT load_id, count(*) AS errors FROM transaction_errors GROUP BY load_id),
ranked AS (
    SELECT 'fewest' AS direction, *, (dense_rank() OVER (ORDER BY errors))::INTEGER AS error_rank FROM counts
    UNION ALL SELECT 'most', *, (dense_rank() OVER (ORDER BY errors DESC))::INTEGER FROM counts
)
SELECT * FROM ranked WHERE error_rank <= 5
