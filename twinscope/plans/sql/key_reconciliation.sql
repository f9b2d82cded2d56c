-- Order ids present on one side only, with both sides' row counts.
WITH u AS (
    SELECT order_id, 1 AS ns, 0 AS nc FROM order_data
    UNION ALL
    SELECT order_id, 0, 1 FROM order_data_clone
),
g AS (SELECT order_id, sum(ns)::BIGINT AS source_rows, sum(nc)::BIGINT AS clone_rows FROM u GROUP BY order_id)
SELECT order_id,
       CASE WHEN clone_rows = 0 THEN 'Missing in clone' ELSE 'Missing in source' END AS difference,
       source_rows, clone_rows
FROM g WHERE source_rows = 0 OR clone_rows = 0;
