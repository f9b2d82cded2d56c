-- Common tables whose catalog row counts differ (two NULLs equal).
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
)
SELECT table_catalog, source_schema, clone_schema, s_name AS table_name,
       s_rows AS source_rows, c_rows AS clone_rows, s_rows - c_rows AS difference
FROM tj
WHERE s_name IS NOT NULL AND c_name IS NOT NULL AND s_rows IS DISTINCT FROM c_rows;
