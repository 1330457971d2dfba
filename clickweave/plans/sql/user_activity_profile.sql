-- instants: first_seen, last_seen
SELECT user_id, bool_or(country IS NOT NULL) AS known, min(event_time) AS first_seen, max(event_time) AS last_seen,
       count(*) AS events, count(DISTINCT session_id) AS sessions,
       CAST(count(*) FILTER (WHERE event_type = 'page_view') AS BIGINT) AS page_views,
       CAST(count(*) FILTER (WHERE event_type = 'search') AS BIGINT) AS searches,
       CAST(count(*) FILTER (WHERE event_type = 'add_to_cart') AS BIGINT) AS cart_additions,
       CAST(count(*) FILTER (WHERE event_type = 'checkout') AS BIGINT) AS checkouts,
       CAST(round(sum(CAST(price AS DECIMAL(38, 8))) FILTER (WHERE event_type = 'checkout'), 2) AS DOUBLE) AS total_spent
FROM serving_once GROUP BY user_id
