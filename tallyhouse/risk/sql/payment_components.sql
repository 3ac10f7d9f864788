-- uses: payment_edges
WITH RECURSIVE links AS (SELECT src, dst FROM payment_edges UNION SELECT dst, src FROM payment_edges),
reach AS (
    SELECT src AS user_id, src AS root FROM links GROUP BY src HAVING src <= min(dst)
    UNION
    SELECT dst, root FROM reach JOIN links ON src = user_id WHERE dst > root
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size
FROM (SELECT user_id, min(root) AS component_id FROM reach GROUP BY user_id)
