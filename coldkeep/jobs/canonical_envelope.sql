SELECT order_id, 'orders-db' AS source_system, 'relational' AS source_type, 'orders' AS source_entity,
  struct_pack(order_id := order_id) AS source_key, closed_at_utc AS event_time_utc, updated_at_utc AS source_updated_at_utc,
  'snapshot' AS operation, archive_batch_id, CAST(1 AS INTEGER) AS schema_version, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS ingested_at_utc
FROM order_archive WHERE year = '2026' AND month = '03' AND day = '15'
