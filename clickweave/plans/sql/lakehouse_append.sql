SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, event_type, count(*) AS row_count
FROM enriched GROUP BY 1, 2
