WITH d AS (SELECT * FROM parsed WHERE event_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY broker_time, "partition", "offset") = 1)
SELECT user_id, count(*) AS checkouts, CAST(round(sum(CAST(price AS DECIMAL(38, 8))), 2) AS DOUBLE) AS total_spent
FROM d WHERE user_id IS NOT NULL AND event_type = 'checkout' GROUP BY user_id
