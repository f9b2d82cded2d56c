-- Every catalogued column labelled by the family of its declared type.
SELECT table_catalog, table_schema AS schema_name, table_name, column_name,
       any_value(ordinal_position)::INTEGER AS ordinal_position, any_value(data_type) AS data_type,
       CASE WHEN contains(upper(any_value(data_type)), 'NUMBER') OR contains(upper(any_value(data_type)), 'INT') OR contains(upper(any_value(data_type)), 'FLOAT') OR contains(upper(any_value(data_type)), 'DOUBLE') THEN 'numeric'
            WHEN contains(upper(any_value(data_type)), 'DATE') OR contains(upper(any_value(data_type)), 'TIMESTAMP') THEN 'date'
            WHEN contains(upper(any_value(data_type)), 'VARCHAR') OR contains(upper(any_value(data_type)), 'TEXT') OR contains(upper(any_value(data_type)), 'STRING') THEN 'string'
            ELSE 'other' END AS type_class
FROM catalog_columns
GROUP BY table_catalog, table_schema, table_name, column_name;
