-- instants: event_time
WITH b AS (SELECT *, CAST(dense_rank() OVER (ORDER BY CAST(timezone('UTC', broker_time) AS DATE)) - 1 AS BIGINT) AS batch_id
           FROM timed)
SELECT batch_id, event_id, user_id, event_type, event_time, CASE WHEN batch_id >= 7 THEN user_agent END AS user_agent
FROM b
