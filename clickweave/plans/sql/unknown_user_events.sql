-- instants: first_seen, last_seen
WITH v AS (SELECT DISTINCT user_id FROM user_signups
           WHERE user_id IS NOT NULL AND username IS NOT NULL AND email IS NOT NULL AND country IS NOT NULL
             AND city IS NOT NULL AND device_type IS NOT NULL)
SELECT s.user_id, count(*) AS events, min(event_time) AS first_seen, max(event_time) AS last_seen,
       bool_or(v.user_id IS NOT NULL) AS signed_up
FROM serving_once s LEFT JOIN v USING (user_id)
WHERE s.user_id NOT IN (SELECT user_id FROM users)
GROUP BY s.user_id
