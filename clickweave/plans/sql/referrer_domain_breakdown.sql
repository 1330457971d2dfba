SELECT CASE WHEN strpos(referrer, '://') > 0
            THEN lower(regexp_extract(substr(referrer, strpos(referrer, '://') + 3), '^([^/?#:]*)', 1)) END AS referrer_host,
       count(*) AS events, count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions
FROM serving_once GROUP BY 1
