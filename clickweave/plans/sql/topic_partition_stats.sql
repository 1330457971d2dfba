-- instants: first_time, last_time
SELECT topic, "partition", count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AS first_time, max("timestamp") AS last_time,
       CAST(count(*) FILTER (WHERE "value" IS NULL) AS BIGINT) AS null_values,
       count(DISTINCT "key") AS distinct_keys
FROM event_messages GROUP BY topic, "partition"
