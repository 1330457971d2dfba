WITH numbered AS (
    SELECT *, row_number() OVER w AS i, lag(page_url) OVER w AS before FROM serving_once
    WINDOW w AS (PARTITION BY session_id ORDER BY event_time, event_id)
),
bought AS (
    SELECT session_id, min(i) AS last, arg_min(struct_pack(price := price), i).price AS paid
    FROM numbered WHERE event_type = 'checkout' GROUP BY session_id
),
paths AS (
    SELECT session_id, any_value(paid) AS paid, string_agg(page_url, ' > ' ORDER BY i) AS path
    FROM numbered JOIN bought USING (session_id)
    WHERE i <= last AND before IS DISTINCT FROM page_url GROUP BY session_id
)
SELECT path, count(*) AS sessions, CAST(round(sum(CAST(paid AS DECIMAL(38, 8))), 2) AS DOUBLE) AS revenue
FROM paths GROUP BY path
