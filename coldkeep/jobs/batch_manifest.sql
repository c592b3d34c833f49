SELECT 'b-' || substr(sha256('orders-db|orders|' || CAST(epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') AS VARCHAR) || '|' || CAST(epoch_us(TIMESTAMPTZ '2026-04-09 00:00:00+00') AS VARCHAR)), 1, 20) AS archive_batch_id,
  'orders-db' AS source_system, 'orders' AS source_entity, TIMESTAMPTZ '2026-04-01 00:00:00+00' AS low_watermark, TIMESTAMPTZ '2026-04-09 00:00:00+00' AS high_watermark,
  count(*) AS source_record_count, count(DISTINCT order_id) AS distinct_keys, min(order_id) AS min_order_id, max(order_id) AS max_order_id,
  min(closed_at_utc) AS min_closed_at, max(closed_at_utc) AS max_closed_at, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount_sum, 'PLANNED' AS status
FROM purchase_orders WHERE closed_at_utc > TIMESTAMPTZ '2026-04-01 00:00:00+00' AND closed_at_utc <= TIMESTAMPTZ '2026-04-09 00:00:00+00'
