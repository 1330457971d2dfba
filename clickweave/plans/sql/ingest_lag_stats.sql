WITH l AS (
    SELECT CAST(timezone('UTC', broker_time) AS DATE) AS broker_date,
           (epoch_us(broker_time) - epoch_us(event_time)) / 1000000.0 AS lag
    FROM timed WHERE event_time IS NOT NULL
),
r AS (SELECT broker_date, lag, row_number() OVER (PARTITION BY broker_date ORDER BY lag) AS rn,
             count(*) OVER (PARTITION BY broker_date) AS n FROM l)
SELECT broker_date, max(n) AS messages,
       max(lag) FILTER (WHERE rn = greatest((n * 50 + 99) // 100, 1)) AS p50,
       max(lag) FILTER (WHERE rn = greatest((n * 90 + 99) // 100, 1)) AS p90,
       max(lag) FILTER (WHERE rn = greatest((n * 99 + 99) // 100, 1)) AS p99,
       max(lag) AS max_lag
FROM r GROUP BY broker_date
