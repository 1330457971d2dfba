-- instants: minute_start, oldest_event_time
SELECT time_bucket(INTERVAL 1 MINUTE, broker_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS minute_start,
       count(*) AS late, min(event_time) AS oldest_event_time
FROM timed WHERE epoch_us(broker_time) - epoch_us(event_time) > 3600000000 GROUP BY 1
