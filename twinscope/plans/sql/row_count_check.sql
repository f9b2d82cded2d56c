-- order_data has at least 1000 rows.
SELECT 'order_data' AS table_name, 'Row Count' AS check_name, 'N/A' AS column_name,
       '>= 1000' AS expected, count(*)::BIGINT AS actual,
       CASE WHEN count(*) >= 1000 THEN 'Pass' ELSE 'Fail' END AS status,
       'Rows: ' || count(*)::BIGINT AS details
FROM order_data;
