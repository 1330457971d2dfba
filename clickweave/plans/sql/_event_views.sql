-- Shared views of the reference SQL (DuckDB): parsed messages, enriched events,
-- serving rows and serving rows with one row per event id.
WITH msg AS (
    SELECT "partition", "offset", "timestamp" AS broker_time, "key", "value", topic,
           CASE WHEN "value" IS NOT NULL AND json_valid(decode("value"))
                     AND json_type(decode("value")) = 'OBJECT'
                THEN decode("value")::JSON END AS j
    FROM event_messages
),
fields AS (
    SELECT "partition", "offset", broker_time, "value", j,
           CASE WHEN json_type(j, '$.attributes') = 'OBJECT' THEN json_extract(j, '$.attributes') END AS a
    FROM msg
),
parsed AS (
    SELECT "partition", "offset", broker_time, "value",
        CASE json_type(j, '$.event_id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.event_id') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.event_id')::VARCHAR END AS event_id,
        CASE json_type(j, '$.user_id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.user_id') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.user_id')::VARCHAR END AS user_id,
        CASE json_type(j, '$.session_id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.session_id') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.session_id')::VARCHAR END AS session_id,
        CASE json_type(j, '$.event_type') WHEN 'VARCHAR' THEN json_extract_string(j, '$.event_type') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.event_type')::VARCHAR END AS event_type,
        CASE json_type(j, '$.page_url') WHEN 'VARCHAR' THEN json_extract_string(j, '$.page_url') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.page_url')::VARCHAR END AS page_url,
        CASE json_type(j, '$.referrer') WHEN 'VARCHAR' THEN json_extract_string(j, '$.referrer') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.referrer')::VARCHAR END AS referrer,
        CASE json_type(j, '$.user_agent') WHEN 'VARCHAR' THEN json_extract_string(j, '$.user_agent') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.user_agent')::VARCHAR END AS user_agent,
        CASE json_type(j, '$.ip_address') WHEN 'VARCHAR' THEN json_extract_string(j, '$.ip_address') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.ip_address')::VARCHAR END AS ip_address,
        CASE json_type(j, '$.timestamp') WHEN 'VARCHAR' THEN json_extract_string(j, '$.timestamp') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.timestamp')::VARCHAR END AS "timestamp",
        CASE json_type(a, '$.item_category') WHEN 'VARCHAR' THEN json_extract_string(a, '$.item_category') WHEN 'NULL' THEN NULL ELSE json_extract(a, '$.item_category')::VARCHAR END AS item_category,
        CASE WHEN json_type(a, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN json_extract(a, '$.price')::DOUBLE END AS price,
        CASE json_type(a, '$.search_query') WHEN 'VARCHAR' THEN json_extract_string(a, '$.search_query') WHEN 'NULL' THEN NULL ELSE json_extract(a, '$.search_query')::VARCHAR END AS search_query
    FROM fields
),
timed AS (
    SELECT *,
        CASE WHEN regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
             THEN TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp"
                                ELSE "timestamp" || '+00:00' END AS TIMESTAMPTZ) END AS event_time
    FROM parsed
),
enriched AS (
    SELECT t.event_id, t.user_id, u.username, u.email, u.country, u.city, u.device_type, u.is_premium,
           t.session_id, t.event_type, t.page_url, t.referrer, t.ip_address, t.event_time,
           t.item_category, t.price, t.search_query,
           t."partition", t."offset", t.broker_time
    FROM timed t LEFT JOIN users u ON t.user_id = u.user_id
),
serving AS (
    SELECT event_id, user_id, username, email, country, city, device_type,
           CAST(is_premium AS TINYINT) AS is_premium, session_id, event_type, page_url, referrer,
           ip_address, date_trunc('second', event_time) AS event_time, item_category, price, search_query,
           "partition", "offset", broker_time
    FROM enriched
    WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL
      AND event_type IS NOT NULL AND page_url IS NOT NULL AND ip_address IS NOT NULL
      AND event_time IS NOT NULL
),
serving_once AS (
    SELECT * FROM serving
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY broker_time, "partition", "offset") = 1
)
