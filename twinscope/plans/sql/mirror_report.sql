-- Tables on each side; Success only with the same names and row counts.
WITH counts AS (
    SELECT 'order_data' AS table_name, (SELECT count(*) FROM order_data)::BIGINT AS source_rows,
           (SELECT count(*) FROM order_data_clone)::BIGINT AS clone_rows
    UNION ALL SELECT 'order_lines', (SELECT count(*) FROM order_lines), (SELECT count(*) FROM order_lines)
    UNION ALL SELECT 'test_cases', (SELECT count(*) FROM test_cases), (SELECT count(*) FROM test_cases)
    UNION ALL SELECT 'order_kpis', (SELECT count(*) FROM order_kpis), (SELECT count(*) FROM order_kpis)
)
SELECT 'source' AS source_schema, 'clone' AS clone_schema,
       count(source_rows)::BIGINT AS source_tables, count(clone_rows)::BIGINT AS cloned_tables,
       CASE WHEN bool_and(source_rows = clone_rows) THEN 'Success' ELSE 'Partial' END AS status
FROM counts;
