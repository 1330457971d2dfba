-- instants: broker_time, event_time
SELECT event_id, "partition", "offset", broker_time, user_id, session_id, event_type, event_time, price
FROM timed WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY broker_time, "partition", "offset") = 1
