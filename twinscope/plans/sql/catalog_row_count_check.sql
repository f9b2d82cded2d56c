-- The row-count check (at least 1 row) from the catalog's counts; views are N/A.
SELECT table_catalog, table_schema AS schema_name, table_name, '>= 1' AS expected,
       any_value(row_count) AS actual,
       CASE WHEN any_value(row_count) IS NULL THEN 'N/A'
            WHEN any_value(row_count) >= 1 THEN 'Pass' ELSE 'Fail' END AS status
FROM catalog_tables
WHERE upper(table_name) NOT IN ('TEST_CASES', 'ORDER_KPIS')
GROUP BY table_catalog, table_schema, table_name;
