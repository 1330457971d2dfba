SELECT country, count(*) AS checkouts, count(DISTINCT user_id) AS buyers,
       CAST(round(sum(CAST(price AS DECIMAL(38, 8))), 2) AS DOUBLE) AS revenue, round(avg(CAST(price AS DECIMAL(38, 8))), 2) AS avg_order
FROM serving_once WHERE event_type = 'checkout' GROUP BY country ORDER BY revenue DESC NULLS LAST
