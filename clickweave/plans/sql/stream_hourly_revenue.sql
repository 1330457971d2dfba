-- instants: window_start
WITH d AS (SELECT * FROM timed WHERE event_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY broker_time, "partition", "offset") = 1)
SELECT time_bucket(INTERVAL 1 HOUR, event_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start, item_category,
       count(*) AS checkouts, CAST(round(sum(CAST(price AS DECIMAL(38, 8))), 2) AS DOUBLE) AS revenue
FROM d WHERE event_type = 'checkout' AND event_time IS NOT NULL GROUP BY 1, 2
