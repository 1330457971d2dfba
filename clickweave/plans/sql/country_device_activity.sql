SELECT country, device_type, count(*) AS event_count, count(DISTINCT user_id) AS active_users
FROM serving WHERE country IS NOT NULL GROUP BY country, device_type ORDER BY event_count DESC
