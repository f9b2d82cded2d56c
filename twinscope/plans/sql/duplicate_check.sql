-- Groups of two or more fully identical rows of order_data.
SELECT 'order_data' AS table_name, 'Duplicates' AS check_name, 'All' AS column_name,
       '0' AS expected, count(*) FILTER (WHERE n > 1)::BIGINT AS actual,
       CASE WHEN count(*) FILTER (WHERE n > 1) = 0 THEN 'Pass' ELSE 'Fail' END AS status,
       'Duplicates: ' || count(*) FILTER (WHERE n > 1)::BIGINT AS details
FROM (SELECT *, count(*) AS n FROM order_data GROUP BY ALL);
