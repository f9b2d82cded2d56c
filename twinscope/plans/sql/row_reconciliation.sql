-- Rows over the common columns that one side holds more often, with the surplus.
WITH s AS (
    SELECT order_id, customer_id, order_ts, loaded_at, status, currency, amount, quantity,
           discount, region_code, tags, ship_to, note, is_test
    FROM order_data
),
c AS (
    SELECT order_id, customer_id, order_ts, loaded_at, status, currency,
           round(amount::VARCHAR::DECIMAL(38, 10), 2)::DECIMAL(18, 2) AS amount,
           quantity::INTEGER AS quantity, discount, region_code, tags, ship_to, note, is_test
    FROM order_data_clone
),
u AS (SELECT *, 1 AS ns, 0 AS nc FROM s UNION ALL SELECT *, 0, 1 FROM c),
g AS (
    SELECT order_id, customer_id, order_ts, loaded_at, status, currency, amount, quantity,
           discount, region_code, tags, ship_to, note, is_test, sum(ns) AS ns, sum(nc) AS nc
    FROM u
    GROUP BY ALL
)
SELECT CASE WHEN ns > nc THEN 'source_only' ELSE 'clone_only' END AS side,
       order_id, loaded_at, status, amount, abs(ns - nc)::BIGINT AS copies
FROM g WHERE ns <> nc;
