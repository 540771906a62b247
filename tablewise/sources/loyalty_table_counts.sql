-- Stored row counts of the menu and members tables.
SELECT 'menu' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM menu
UNION ALL SELECT 'members', count(*) FROM members
