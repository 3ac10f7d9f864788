-- uses: view_violations
SELECT sender, violation_severity, count(*) AS violations,
       (row_number() OVER (ORDER BY count(*) DESC, sender, violation_severity))::INTEGER AS place
FROM view_violations
GROUP BY sender, violation_severity
QUALIFY place <= 50000
