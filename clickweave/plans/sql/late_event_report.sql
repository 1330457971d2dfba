SELECT CAST(timezone('UTC', broker_time) AS DATE) AS broker_date, count(*) AS messages,
       CAST(count(*) FILTER (WHERE (epoch_us(broker_time) - epoch_us(event_time)) / 1000000.0 > 3600) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE event_time IS NULL) AS BIGINT) AS bad_time,
       max((epoch_us(broker_time) - epoch_us(event_time)) / 1000000.0) AS max_lag_seconds
FROM timed GROUP BY 1
