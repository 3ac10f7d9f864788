-- uses: payment_edges, rule_settings
WITH RECURSIVE reached(user_id, hops, nearest_listed_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 0, user_id
    FROM (SELECT unnest([src, dst]) AS user_id FROM payment_edges)
    WHERE user_id IN (SELECT unnest(blacklist) FROM rule_settings WHERE rule_type = 'sender_blacklist')
    UNION ALL
    SELECT dst, min(hops) + 1, min(nearest_listed_id)
    FROM reached JOIN payment_edges ON src = user_id
    WHERE dst NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY dst
)
SELECT * FROM reached
