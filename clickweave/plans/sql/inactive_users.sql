-- instants: signup_timestamp
SELECT user_id, signup_timestamp, is_premium FROM users
WHERE user_id NOT IN (SELECT user_id FROM serving)
