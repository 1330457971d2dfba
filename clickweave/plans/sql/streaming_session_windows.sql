-- instants: session_start, session_end
WITH e AS (
    SELECT user_id, event_time,
           CASE WHEN lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) IS NULL
                  OR event_time >= max(event_time) OVER (PARTITION BY user_id ORDER BY event_time
                                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 30 MINUTE
                THEN 1 ELSE 0 END AS flag
    FROM timed WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
n AS (SELECT user_id, event_time, sum(flag) OVER (PARTITION BY user_id ORDER BY event_time
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn FROM e)
SELECT user_id, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end, count(*) AS events
FROM n GROUP BY user_id, sn
