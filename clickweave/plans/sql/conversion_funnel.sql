WITH ev AS (SELECT user_id, event_type, event_time FROM serving),
s1 AS (SELECT user_id, min(event_time) AS t FROM ev WHERE event_type = 'page_view' GROUP BY user_id),
s2 AS (SELECT e.user_id, min(e.event_time) AS t FROM ev e JOIN s1 USING (user_id)
       WHERE e.event_type = 'add_to_cart' AND e.event_time > s1.t GROUP BY e.user_id),
s3 AS (SELECT e.user_id, min(e.event_time) AS t FROM ev e JOIN s2 USING (user_id)
       WHERE e.event_type = 'checkout' AND e.event_time > s2.t GROUP BY e.user_id),
c AS (SELECT (SELECT count(*) FROM s1) AS n1, (SELECT count(*) FROM s2) AS n2, (SELECT count(*) FROM s3) AS n3)
SELECT 1 AS step, 'page_view' AS event_type, n1 AS users, CASE WHEN n1 > 0 THEN n1 / n1 END AS conversion FROM c
UNION ALL SELECT 2, 'add_to_cart', n2, CASE WHEN n1 > 0 THEN n2 / n1 END FROM c
UNION ALL SELECT 3, 'checkout', n3, CASE WHEN n1 > 0 THEN n3 / n1 END FROM c
