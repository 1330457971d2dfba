SELECT event_type, count(*) AS event_count, count(DISTINCT user_id) AS unique_users,
       round(avg(CAST(price AS DECIMAL(38, 8))), 2) AS avg_price
FROM enriched GROUP BY event_type ORDER BY event_count DESC
