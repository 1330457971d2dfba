SELECT event_date, user_id, events, events / total AS share
FROM (
    SELECT event_date, user_id, events, sum(events) OVER (PARTITION BY event_date) AS total
    FROM (SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, user_id, count(*) AS events
          FROM serving_once GROUP BY 1, 2)
)
WHERE events > 0.01 * total
