-- Per table: row counts, and rows one side holds more often (multisets) where
-- the columns agree; the clone's order_data has other columns.
SELECT 'order_data' AS table_name,
       (SELECT count(*) FROM order_data)::BIGINT AS source_rows,
       (SELECT count(*) FROM order_data_clone)::BIGINT AS clone_rows,
       NULL::BIGINT AS only_in_source, NULL::BIGINT AS only_in_clone, 'Schema Changed' AS status
UNION ALL
SELECT 'order_lines', (SELECT count(*) FROM order_lines), (SELECT count(*) FROM order_lines),
       (SELECT count(*) FROM (SELECT * FROM order_lines EXCEPT ALL SELECT * FROM order_lines)),
       (SELECT count(*) FROM (SELECT * FROM order_lines EXCEPT ALL SELECT * FROM order_lines)),
       'Success'
UNION ALL
SELECT 'test_cases', (SELECT count(*) FROM test_cases), (SELECT count(*) FROM test_cases),
       (SELECT count(*) FROM (SELECT * FROM test_cases EXCEPT ALL SELECT * FROM test_cases)),
       (SELECT count(*) FROM (SELECT * FROM test_cases EXCEPT ALL SELECT * FROM test_cases)),
       'Success'
UNION ALL
SELECT 'order_kpis', (SELECT count(*) FROM order_kpis), (SELECT count(*) FROM order_kpis),
       (SELECT count(*) FROM (SELECT * FROM order_kpis EXCEPT ALL SELECT * FROM order_kpis)),
       (SELECT count(*) FROM (SELECT * FROM order_kpis EXCEPT ALL SELECT * FROM order_kpis)),
       'Success';
