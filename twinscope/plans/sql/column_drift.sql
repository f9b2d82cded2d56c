-- Columns of common tables present on one side only.
WITH schemas AS (
    SELECT DISTINCT table_catalog, table_schema FROM catalog_tables
),
pairs AS (
    SELECT s.table_catalog, s.table_schema AS source_schema,
           c.table_schema AS clone_schema, c.table_catalog AS clone_catalog
    FROM schemas s
    JOIN schemas c
      ON upper(c.table_catalog) = upper(s.table_catalog)
     AND upper(c.table_schema) = upper(s.table_schema) || '_CLONE'
),
tabs AS (
    SELECT table_catalog, table_schema, table_name, any_value(row_count) AS row_count
    FROM catalog_tables
    GROUP BY table_catalog, table_schema, table_name
),
src AS (
    SELECT p.table_catalog, p.source_schema, p.clone_schema, p.clone_catalog,
           t.table_name, t.row_count
    FROM pairs p JOIN tabs t
      ON t.table_catalog = p.table_catalog AND t.table_schema = p.source_schema
),
cln AS (
    SELECT p.table_catalog, p.source_schema, p.clone_schema, p.clone_catalog,
           t.table_name, t.row_count
    FROM pairs p JOIN tabs t
      ON t.table_catalog = p.clone_catalog AND t.table_schema = p.clone_schema
),
tj AS (
    SELECT coalesce(s.table_catalog, c.table_catalog) AS table_catalog,
           coalesce(s.source_schema, c.source_schema) AS source_schema,
           coalesce(s.clone_schema, c.clone_schema) AS clone_schema,
           coalesce(s.clone_catalog, c.clone_catalog) AS clone_catalog,
           s.table_name AS s_name, c.table_name AS c_name,
           s.row_count AS s_rows, c.row_count AS c_rows
    FROM src s FULL OUTER JOIN cln c
      ON s.table_catalog = c.table_catalog AND s.source_schema = c.source_schema
     AND s.clone_schema = c.clone_schema AND upper(s.table_name) = upper(c.table_name)
),
cols AS (
    SELECT table_catalog, table_schema, table_name, column_name, any_value(data_type) AS data_type
    FROM catalog_columns
    GROUP BY table_catalog, table_schema, table_name, column_name
),
common AS (
    SELECT * FROM tj WHERE s_name IS NOT NULL AND c_name IS NOT NULL
),
sc AS (
    SELECT m.table_catalog, m.source_schema, m.clone_schema, m.s_name AS table_name,
           x.column_name, x.data_type
    FROM common m JOIN cols x
      ON x.table_catalog = m.table_catalog AND x.table_schema = m.source_schema
     AND x.table_name = m.s_name
),
cc AS (
    SELECT m.table_catalog, m.source_schema, m.clone_schema, m.s_name AS table_name,
           x.column_name, x.data_type
    FROM common m JOIN cols x
      ON x.table_catalog = m.clone_catalog AND x.table_schema = m.clone_schema
     AND x.table_name = m.c_name
),
cj AS (
    SELECT coalesce(s.table_catalog, c.table_catalog) AS table_catalog,
           coalesce(s.source_schema, c.source_schema) AS source_schema,
           coalesce(s.clone_schema, c.clone_schema) AS clone_schema,
           coalesce(s.table_name, c.table_name) AS table_name,
           s.column_name AS s_col, c.column_name AS c_col,
           s.data_type AS source_type, c.data_type AS clone_type
    FROM sc s FULL OUTER JOIN cc c
      ON s.table_catalog = c.table_catalog AND s.source_schema = c.source_schema
     AND s.clone_schema = c.clone_schema AND s.table_name = c.table_name
     AND upper(s.column_name) = upper(c.column_name)
)
SELECT table_catalog, source_schema, clone_schema, table_name,
       coalesce(s_col, c_col) AS column_name,
       CASE WHEN c_col IS NULL THEN 'Missing in clone' ELSE 'Missing in source' END AS difference,
       source_type, clone_type
FROM cj WHERE s_col IS NULL OR c_col IS NULL;
