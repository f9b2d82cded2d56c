-- Orders whose load the clone lacks, in the clone's columns, with their planned batch.
SELECT o.order_id, o.customer_id, o.order_ts, o.loaded_at, o.status, o.currency,
       CAST(o.amount AS DOUBLE) AS amount, CAST(o.quantity AS BIGINT) AS quantity, o.discount,
       o.region_code, o.ship_to, o.tags, o.note, o.is_test, p.batch_id
FROM order_data o
LEFT JOIN (SELECT DISTINCT order_id, loaded_at, batch_id FROM load_batches) p
  ON p.order_id = o.order_id AND p.loaded_at = o.loaded_at
WHERE NOT EXISTS (
  SELECT 1 FROM order_data_clone c WHERE c.order_id = o.order_id AND c.loaded_at = o.loaded_at
)
