SELECT 'users' AS table_name, count(*) AS row_count FROM users
UNION ALL
SELECT 'serving' AS table_name, count(*) AS row_count FROM serving
