-- Rows and amount totals per order date on both sides.
WITH u AS (
    SELECT CAST(order_ts AS DATE) AS order_date, amount AS amt, 1 AS ns, 0 AS nc FROM order_data
    UNION ALL
    SELECT CAST(order_ts AS DATE), round(amount::VARCHAR::DECIMAL(38, 10), 2)::DECIMAL(18, 2), 0, 1
    FROM order_data_clone
),
g AS (
    SELECT order_date, sum(ns)::BIGINT AS source_rows, sum(nc)::BIGINT AS clone_rows,
           sum(amt) FILTER (WHERE ns = 1)::DECIMAL(38, 2) AS source_amount,
           sum(amt) FILTER (WHERE nc = 1)::DECIMAL(38, 2) AS clone_amount
    FROM u GROUP BY order_date
)
SELECT order_date, source_rows, clone_rows, source_amount, clone_amount,
       CASE WHEN source_rows = clone_rows AND source_amount IS NOT DISTINCT FROM clone_amount
            THEN 'Match' ELSE 'Mismatch' END AS status
FROM g;
