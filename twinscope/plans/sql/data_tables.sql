-- Catalogued tables eligible for quality checks: all but the two rule tables.
SELECT DISTINCT table_catalog, table_schema AS schema_name, table_name
FROM catalog_tables
WHERE upper(table_name) NOT IN ('TEST_CASES', 'ORDER_KPIS');
