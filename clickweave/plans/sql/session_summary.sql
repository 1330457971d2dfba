-- instants: first_event, last_event
SELECT session_id, min(user_id) AS user_id, min(event_time) AS first_event, max(event_time) AS last_event,
       (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1000000.0 AS duration_seconds,
       count(*) AS events, CAST(count(*) FILTER (WHERE event_type = 'page_view') AS BIGINT) AS page_views,
       bool_or(event_type = 'checkout') AS converted
FROM serving_once GROUP BY session_id
