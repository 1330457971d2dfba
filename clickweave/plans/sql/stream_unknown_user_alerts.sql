-- instants: event_time
SELECT "partition", "offset", user_id, event_type, event_time FROM timed
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)
