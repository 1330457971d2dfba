WITH r AS (SELECT DISTINCT ON (request_id) * FROM user_signups ORDER BY request_id),
v AS (SELECT *, user_id IS NOT NULL AND username IS NOT NULL AND email IS NOT NULL AND country IS NOT NULL
                AND city IS NOT NULL AND device_type IS NOT NULL AS valid FROM r),
f AS (SELECT user_id, arg_min(request_id, (submitted_at, request_id)) AS first_request FROM v WHERE valid GROUP BY user_id)
SELECT v.request_id, v.user_id,
       CASE WHEN NOT v.valid THEN 'invalid'
            WHEN v.user_id IN (SELECT user_id FROM users) THEN 'exists'
            WHEN v.request_id = f.first_request THEN 'inserted'
            ELSE 'superseded' END AS outcome
FROM v LEFT JOIN f USING (user_id)
