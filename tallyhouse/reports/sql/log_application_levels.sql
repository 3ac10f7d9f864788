WITH apps AS (
    SELECT app_name, least(row_number() OVER (ORDER BY count(*) DESC, app_name), 6)::INTEGER AS app_place
    FROM app_logs
    WHERE app_name IS NOT NULL
    GROUP BY app_name
), levels AS (
    SELECT app_place, min(app_name) AS app, log_level AS level, count(*) AS n,
           least(row_number() OVER (PARTITION BY app_place ORDER BY count(*) DESC, log_level), 4)::INTEGER
               AS level_place
    FROM app_logs JOIN apps USING (app_name)
    WHERE log_level IS NOT NULL
    GROUP BY app_place, log_level
)
SELECT app_place, level_place,
       CASE WHEN app_place = 6 THEN 'Other' ELSE min(app) END AS app_name,
       CASE WHEN level_place = 4 THEN 'Other' ELSE min(level) END AS log_level,
       sum(n)::BIGINT AS event_count
FROM levels
GROUP BY app_place, level_place
