-- uses: payment_edges
WITH RECURSIVE shares AS (
    SELECT src, dst, payments / sum(payments) OVER (PARTITION BY src) AS share FROM payment_edges
), accounts AS (
    SELECT user_id, bool_or(pays) AS pays, count(*) OVER () AS n
    FROM (SELECT src AS user_id, true AS pays FROM shares UNION ALL SELECT dst, false FROM shares)
    GROUP BY user_id
), scores AS (
    SELECT 0 AS step, user_id, pays, n, 1 / n AS score FROM accounts
    UNION ALL
    SELECT step + 1, user_id, pays, n,
           0.15 / n + 0.85 * (coalesce(passed, 0) + sum(CASE WHEN pays THEN 0 ELSE score END) OVER () / n)
    FROM scores
    LEFT JOIN (SELECT dst, sum(score * share) AS passed FROM scores JOIN shares ON src = user_id GROUP BY dst)
      ON dst = user_id
    WHERE step < 20
)
SELECT user_id, score FROM scores WHERE step = 20
