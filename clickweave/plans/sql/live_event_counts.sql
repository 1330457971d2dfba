SELECT event_type, count(*) AS event_count FROM parsed GROUP BY event_type
