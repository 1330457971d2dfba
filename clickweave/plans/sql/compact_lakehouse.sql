SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, event_type, count(*) AS row_count,
       CAST(ceil(count(*) / 1000000.0) AS BIGINT) AS file_count
FROM enriched GROUP BY 1, 2
