-- instants: session_start, session_end
WITH e AS (
    SELECT user_id, event_time,
           CASE WHEN lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) IS NULL
                  OR epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)) > 1800000000
                THEN 1 ELSE 0 END AS flag
    FROM serving_once
),
n AS (SELECT user_id, event_time, sum(flag) OVER (PARTITION BY user_id ORDER BY event_time
                                                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn FROM e)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
       CAST(sn AS INTEGER) AS session_number
FROM n GROUP BY user_id, sn
