SELECT username, email,
       CAST(count(*) FILTER (WHERE event_type = 'add_to_cart') AS BIGINT) AS cart_additions,
       CAST(count(*) FILTER (WHERE event_type = 'checkout') AS BIGINT) AS checkouts,
       CAST(round(sum(CAST(price AS DECIMAL(38, 8))) FILTER (WHERE event_type = 'checkout'), 2) AS DOUBLE) AS total_spent
FROM serving WHERE is_premium = 1 GROUP BY username, email ORDER BY total_spent DESC NULLS LAST
