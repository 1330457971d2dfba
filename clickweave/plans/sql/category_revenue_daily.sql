SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, item_category,
       count(*) AS checkouts, count(DISTINCT user_id) AS buyers, CAST(round(sum(CAST(price AS DECIMAL(38, 8))), 2) AS DOUBLE) AS revenue
FROM serving_once WHERE event_type = 'checkout' GROUP BY 1, 2
