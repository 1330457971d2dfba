WITH carts AS (SELECT user_id, event_time AS t FROM serving_once WHERE event_type = 'add_to_cart'),
chk AS (SELECT user_id, event_time AS t FROM serving_once WHERE event_type = 'checkout'),
marked AS (
    SELECT c.t, EXISTS (SELECT 1 FROM chk k WHERE k.user_id = c.user_id AND k.t > c.t
                        AND k.t <= c.t + INTERVAL 24 HOUR) AS saved
    FROM carts c
)
SELECT CAST(timezone('UTC', t) AS DATE) AS event_date, count(*) AS carts,
       CAST(count(*) FILTER (WHERE NOT saved) AS BIGINT) AS abandoned,
       count(*) FILTER (WHERE NOT saved) / count(*) AS abandonment_rate
FROM marked GROUP BY 1
