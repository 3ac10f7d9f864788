WITH ranked AS (
    SELECT log_level AS level, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, log_level) AS r
    FROM app_logs
    WHERE log_level IS NOT NULL
    GROUP BY log_level
)
SELECT least(r, 6)::INTEGER AS place, CASE WHEN r <= 5 THEN level ELSE 'Other' END AS log_level,
       sum(n)::BIGINT AS event_count, sum(n) / (SELECT sum(n) FROM ranked) AS event_share
FROM ranked
GROUP BY 1, 2
