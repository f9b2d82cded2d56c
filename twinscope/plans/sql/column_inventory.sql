-- Every column of the catalog snapshot with position and declared type, copies once.
SELECT table_catalog, table_schema AS schema_name, table_name, column_name,
       any_value(ordinal_position)::INTEGER AS ordinal_position, any_value(data_type) AS data_type
FROM catalog_columns
GROUP BY table_catalog, table_schema, table_name, column_name;
