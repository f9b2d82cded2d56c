-- Per batch: rows on both sides, loads that one side lacks, and clone rows that equal no source row of their load.
WITH s AS (
    SELECT order_id, customer_id, order_ts, loaded_at, status, currency, amount, quantity,
           discount, region_code, tags, ship_to, note, is_test
    FROM order_data
),
c AS (
    SELECT order_id, customer_id, order_ts, loaded_at, status, currency,
           round(amount::VARCHAR::DECIMAL(38, 10), 2)::DECIMAL(18, 2) AS amount,
           quantity::INTEGER AS quantity, discount, region_code, tags, ship_to, note, is_test, batch_id
    FROM order_data_clone
),
plan AS (SELECT order_id, loaded_at, min(batch_id) AS batch_id FROM load_batches GROUP BY ALL),
distinct_s AS (SELECT DISTINCT *, true AS known FROM s),
of_source AS (
    SELECT p.batch_id, count(*) AS source_rows,
           count(*) FILTER (NOT EXISTS (FROM c WHERE c.order_id = s.order_id AND c.loaded_at = s.loaded_at)) AS missing_rows
    FROM s LEFT JOIN plan p USING (order_id, loaded_at)
    GROUP BY ALL
),
of_clone AS (
    SELECT c.batch_id, count(*) AS clone_rows,
           count(*) FILTER (l.order_id IS NULL) AS extra_rows,
           count(*) FILTER (l.order_id IS NOT NULL AND d.known IS NULL) AS changed_rows
    FROM c
    LEFT JOIN (SELECT DISTINCT order_id, loaded_at FROM s) l ON l.order_id = c.order_id AND l.loaded_at = c.loaded_at
    LEFT JOIN distinct_s d
      ON d.order_id = c.order_id AND d.loaded_at = c.loaded_at
     AND d.customer_id IS NOT DISTINCT FROM c.customer_id AND d.order_ts IS NOT DISTINCT FROM c.order_ts
     AND d.status IS NOT DISTINCT FROM c.status AND d.currency IS NOT DISTINCT FROM c.currency
     AND d.amount IS NOT DISTINCT FROM c.amount AND d.quantity IS NOT DISTINCT FROM c.quantity
     AND d.discount IS NOT DISTINCT FROM c.discount AND d.region_code IS NOT DISTINCT FROM c.region_code
     AND d.tags IS NOT DISTINCT FROM c.tags AND d.ship_to IS NOT DISTINCT FROM c.ship_to
     AND d.note IS NOT DISTINCT FROM c.note AND d.is_test IS NOT DISTINCT FROM c.is_test
    GROUP BY ALL
),
total AS (
    SELECT batch_id, sum(source_rows)::BIGINT AS source_rows, sum(clone_rows)::BIGINT AS clone_rows,
           sum(missing_rows)::BIGINT AS missing_rows, sum(extra_rows)::BIGINT AS extra_rows, sum(changed_rows)::BIGINT AS changed_rows
    FROM (
        SELECT batch_id, source_rows, 0 AS clone_rows, missing_rows, 0 AS extra_rows, 0 AS changed_rows FROM of_source
        UNION ALL
        SELECT batch_id, 0, clone_rows, 0, extra_rows, changed_rows FROM of_clone
    )
    GROUP BY batch_id
)
SELECT *, CASE WHEN missing_rows + extra_rows + changed_rows = 0 THEN 'Match' ELSE 'Mismatch' END AS status FROM total;
