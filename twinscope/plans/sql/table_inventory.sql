-- Every table or view of the catalog snapshot, names as stored, copies once.
SELECT table_catalog, table_schema AS schema_name, table_name, any_value(table_type) AS table_type
FROM catalog_tables
GROUP BY table_catalog, table_schema, table_name;
