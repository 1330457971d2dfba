SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, count(*) AS events,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT CASE WHEN country IS NOT NULL THEN user_id END) AS known_users
FROM serving GROUP BY 1
