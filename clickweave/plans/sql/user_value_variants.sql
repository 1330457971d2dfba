SELECT column_name, raw_value, cleaned, users
FROM (
    SELECT column_name, raw_value, lower(regexp_replace(raw_value, '^\s+|\s+$', '', 'g')) AS cleaned, count(*) AS users
    FROM (SELECT 'country' AS column_name, country AS raw_value FROM users
          UNION ALL SELECT 'city', city FROM users
          UNION ALL SELECT 'device_type', device_type FROM users)
    WHERE raw_value IS NOT NULL
    GROUP BY 1, 2
)
QUALIFY count(*) OVER (PARTITION BY column_name, cleaned) > 1
