SELECT event_id, user_id, session_id, event_type, page_url, referrer, user_agent, ip_address, "timestamp",
       item_category, price, search_query
FROM parsed WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY broker_time, "partition", "offset") = 1
