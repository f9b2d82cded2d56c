-- Each order's latest rows loaded by 1 July 2025 on both sides, compared as sets.
WITH s AS (
    SELECT order_id, customer_id, order_ts, loaded_at, status, currency, amount, quantity,
           discount, region_code, tags, ship_to, note, is_test
    FROM order_data WHERE loaded_at <= TIMESTAMP '2025-07-01'
),
c AS (
    SELECT order_id, customer_id, order_ts, loaded_at, status, currency,
           round(amount::VARCHAR::DECIMAL(38, 10), 2)::DECIMAL(18, 2) AS amount,
           quantity::INTEGER AS quantity, discount, region_code, tags, ship_to, note, is_test
    FROM order_data_clone WHERE loaded_at <= TIMESTAMP '2025-07-01'
),
ss AS (SELECT DISTINCT * FROM s QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY order_id)),
cc AS (SELECT DISTINCT * FROM c QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY order_id)),
odd AS (SELECT DISTINCT order_id FROM ((FROM ss EXCEPT FROM cc) UNION ALL (FROM cc EXCEPT FROM ss))),
so AS (SELECT order_id, any_value(loaded_at) AS loaded_at, min(amount) AS amount FROM ss GROUP BY order_id),
co AS (SELECT order_id, any_value(loaded_at) AS loaded_at, min(amount) AS amount FROM cc GROUP BY order_id)
SELECT order_id, so.loaded_at AS source_loaded_at, co.loaded_at AS clone_loaded_at,
       so.amount AS source_amount, co.amount AS clone_amount,
       CASE WHEN co.loaded_at IS NULL THEN 'Missing in clone'
            WHEN so.loaded_at IS NULL THEN 'Missing in source'
            WHEN order_id IN (SELECT order_id FROM odd) THEN 'Mismatch'
            ELSE 'Match' END AS status
FROM so FULL JOIN co USING (order_id);
