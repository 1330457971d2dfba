WITH t AS (
    SELECT regexp_replace(
               regexp_replace(lower(nfc_normalize(search_query)),
                              '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),
               '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g') AS term,
           user_id
    FROM serving_once WHERE event_type = 'search' AND search_query IS NOT NULL
)
SELECT term, count(*) AS searches, count(DISTINCT user_id) AS users FROM t WHERE term <> '' GROUP BY term
