-- A faithful mirror shows no drift against its source.
SELECT NULL::VARCHAR AS table_name, NULL::VARCHAR AS column_name, NULL::VARCHAR AS difference,
       NULL::VARCHAR AS source_type, NULL::VARCHAR AS clone_type
WHERE false;
