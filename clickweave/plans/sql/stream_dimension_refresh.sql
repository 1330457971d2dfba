WITH r AS (SELECT DISTINCT ON (request_id) * FROM user_signups ORDER BY request_id),
first_signup AS (
    SELECT * FROM r
    WHERE user_id IS NOT NULL AND username IS NOT NULL AND email IS NOT NULL AND country IS NOT NULL
      AND city IS NOT NULL AND device_type IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY submitted_at, request_id) = 1
),
m AS (SELECT t."partition", t."offset", t.user_id, CAST(timezone('UTC', t.broker_time) AS DATE) AS batch_date FROM timed t)
SELECT m."partition", m."offset", m.batch_date, m.user_id,
       coalesce(u.username, CASE WHEN f.submitted_at < CAST(m.batch_date AS TIMESTAMPTZ) THEN f.username END) AS username,
       coalesce(u.country, CASE WHEN f.submitted_at < CAST(m.batch_date AS TIMESTAMPTZ) THEN f.country END) AS country,
       coalesce(u.device_type, CASE WHEN f.submitted_at < CAST(m.batch_date AS TIMESTAMPTZ) THEN f.device_type END) AS device_type,
       CASE WHEN u.user_id IS NOT NULL THEN u.is_premium
            WHEN f.submitted_at < CAST(m.batch_date AS TIMESTAMPTZ) THEN coalesce(f.is_premium, false) END AS is_premium
FROM m LEFT JOIN users u ON m.user_id = u.user_id LEFT JOIN first_signup f ON m.user_id = f.user_id
