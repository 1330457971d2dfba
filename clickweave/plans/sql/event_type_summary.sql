SELECT event_type, count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
       round(avg(CAST(price AS DECIMAL(38, 8))), 2) AS avg_item_price
FROM serving GROUP BY event_type ORDER BY total_events DESC
