-- instants: event_time
WITH b AS (SELECT *, CAST(dense_rank() OVER (ORDER BY CAST(timezone('UTC', broker_time) AS DATE)) - 1 AS BIGINT) AS batch_id
           FROM enriched)
SELECT batch_id, event_id, user_id, event_type, event_time, price, country,
       CAST(timezone('UTC', event_time) AS DATE) AS event_date
FROM b WHERE batch_id <= 6
