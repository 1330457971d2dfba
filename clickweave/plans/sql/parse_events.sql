SELECT "partition", "offset", event_id, user_id, session_id, event_type, page_url, referrer, user_agent,
       ip_address, "timestamp", item_category, price, search_query
FROM parsed
