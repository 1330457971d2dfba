SELECT 'lakehouse' AS sink, count(*) AS row_count FROM enriched
UNION ALL
SELECT 'serving' AS sink, count(*) AS row_count FROM serving
