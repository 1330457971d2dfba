WITH ev AS (SELECT user_id, device_type, event_type, event_time FROM serving),
s1 AS (SELECT user_id, any_value(device_type) AS g, min(event_time) AS t FROM ev WHERE event_type = 'page_view' GROUP BY user_id),
s2 AS (SELECT e.user_id, s1.g, min(e.event_time) AS t FROM ev e JOIN s1 USING (user_id)
       WHERE e.event_type = 'add_to_cart' AND e.event_time > s1.t GROUP BY e.user_id, s1.g),
s3 AS (SELECT e.user_id, s2.g, min(e.event_time) AS t FROM ev e JOIN s2 USING (user_id)
       WHERE e.event_type = 'checkout' AND e.event_time > s2.t GROUP BY e.user_id, s2.g),
n AS (SELECT g, 1 AS step, count(*) AS users FROM s1 GROUP BY g
      UNION ALL SELECT g, 2, count(*) FROM s2 GROUP BY g
      UNION ALL SELECT g, 3, count(*) FROM s3 GROUP BY g),
grid AS (SELECT g, users AS first_users, 1 AS step, 'page_view' AS event_type FROM n WHERE step = 1
         UNION ALL SELECT g, users, 2, 'add_to_cart' FROM n WHERE step = 1
         UNION ALL SELECT g, users, 3, 'checkout' FROM n WHERE step = 1)
SELECT grid.g AS device_type, CAST(grid.step AS INTEGER) AS step, grid.event_type,
       coalesce(n.users, 0) AS users, coalesce(n.users, 0) / grid.first_users AS conversion
FROM grid LEFT JOIN n ON grid.g IS NOT DISTINCT FROM n.g AND grid.step = n.step
