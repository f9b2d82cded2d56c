-- Row counts of the four tables in the source and clone schemas.
WITH counts AS (
    SELECT 'order_data' AS table_name, (SELECT count(*) FROM order_data)::BIGINT AS source_rows,
           (SELECT count(*) FROM order_data_clone)::BIGINT AS clone_rows
    UNION ALL SELECT 'order_lines', (SELECT count(*) FROM order_lines), (SELECT count(*) FROM order_lines)
    UNION ALL SELECT 'test_cases', (SELECT count(*) FROM test_cases), (SELECT count(*) FROM test_cases)
    UNION ALL SELECT 'order_kpis', (SELECT count(*) FROM order_kpis), (SELECT count(*) FROM order_kpis)
)
SELECT table_name, source_rows, clone_rows,
       CASE WHEN source_rows = clone_rows THEN 'Match' ELSE 'Mismatch' END AS status
FROM counts;
