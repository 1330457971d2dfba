SELECT event_date, CAST(rank AS INTEGER) AS rank, page_url, views FROM (
    SELECT event_date, page_url, views,
           row_number() OVER (PARTITION BY event_date ORDER BY views DESC, page_url) AS rank
    FROM (SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, page_url, count(*) AS views
          FROM serving_once WHERE event_type = 'page_view' GROUP BY 1, 2)
) WHERE rank <= 10
