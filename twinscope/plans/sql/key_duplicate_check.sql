-- (order_id, line_no) values held by two or more order_lines rows.
SELECT 'order_lines' AS table_name, 'Duplicates' AS check_name, 'order_id, line_no' AS column_name,
       '0' AS expected, count(*) FILTER (WHERE n > 1)::BIGINT AS actual,
       CASE WHEN count(*) FILTER (WHERE n > 1) = 0 THEN 'Pass' ELSE 'Fail' END AS status,
       'Duplicates: ' || count(*) FILTER (WHERE n > 1)::BIGINT AS details
FROM (SELECT order_id, line_no, count(*) AS n FROM order_lines GROUP BY ALL);
