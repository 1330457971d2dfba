SELECT "partition", "offset",
       CASE WHEN event_id IS NULL THEN 'event_id' WHEN user_id IS NULL THEN 'user_id'
            WHEN session_id IS NULL THEN 'session_id' WHEN event_type IS NULL THEN 'event_type'
            WHEN page_url IS NULL THEN 'page_url' WHEN ip_address IS NULL THEN 'ip_address'
            WHEN event_time IS NULL THEN 'event_time' END AS reason,
       decode("value") AS "value"
FROM timed
WHERE event_id IS NULL OR user_id IS NULL OR session_id IS NULL OR event_type IS NULL
   OR page_url IS NULL OR ip_address IS NULL OR event_time IS NULL
