-- Row-count (at least 1) and duplicate-group checks of the source schema's data tables.
SELECT 'order_data' AS table_name, 'Row Count' AS check_name, 'N/A' AS column_name, '>= 1' AS expected,
       coalesce(sum(n), 0)::BIGINT AS actual,
       CASE WHEN coalesce(sum(n), 0) >= 1 THEN 'Pass' ELSE 'Fail' END AS status,
       'Rows: ' || coalesce(sum(n), 0)::BIGINT AS details
FROM (SELECT *, count(*) AS n FROM order_data GROUP BY ALL)
UNION ALL
SELECT 'order_data', 'Duplicates', 'All', '0',
       count(*) FILTER (WHERE n > 1)::BIGINT,
       CASE WHEN count(*) FILTER (WHERE n > 1) = 0 THEN 'Pass' ELSE 'Fail' END,
       'Duplicates: ' || count(*) FILTER (WHERE n > 1)::BIGINT
FROM (SELECT *, count(*) AS n FROM order_data GROUP BY ALL)
UNION ALL
SELECT 'order_lines' AS table_name, 'Row Count' AS check_name, 'N/A' AS column_name, '>= 1' AS expected,
       coalesce(sum(n), 0)::BIGINT AS actual,
       CASE WHEN coalesce(sum(n), 0) >= 1 THEN 'Pass' ELSE 'Fail' END AS status,
       'Rows: ' || coalesce(sum(n), 0)::BIGINT AS details
FROM (SELECT *, count(*) AS n FROM order_lines GROUP BY ALL)
UNION ALL
SELECT 'order_lines', 'Duplicates', 'All', '0',
       count(*) FILTER (WHERE n > 1)::BIGINT,
       CASE WHEN count(*) FILTER (WHERE n > 1) = 0 THEN 'Pass' ELSE 'Fail' END,
       'Duplicates: ' || count(*) FILTER (WHERE n > 1)::BIGINT
FROM (SELECT *, count(*) AS n FROM order_lines GROUP BY ALL)
;
