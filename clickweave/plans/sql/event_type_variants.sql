SELECT event_type, count(*) AS messages,
       lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS cleaned,
       coalesce(lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g'))
                IN ('page_view', 'click', 'search', 'add_to_cart', 'checkout'), false) AS matches_known
FROM parsed
WHERE event_type IS NULL OR event_type NOT IN ('page_view', 'click', 'search', 'add_to_cart', 'checkout')
GROUP BY event_type
