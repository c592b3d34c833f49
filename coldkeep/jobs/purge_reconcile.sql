WITH latest AS (
  SELECT archive_batch_id,
         arg_max(struct_pack(source_system := source_system, source_entity := source_entity, low_watermark := low_watermark,
                             high_watermark := high_watermark, status := status, updated_at := updated_at),
                 struct_pack(u := updated_at, r := coalesce(list_position(['PLANNED','INGESTING','INGESTED','VALIDATING','FAILED','VALIDATION_FAILED','PUBLISHED','GRACE_PERIOD','PURGING','PURGE_PARTIAL','COMPLETED'], status), 0))) AS l,
         count(DISTINCT CASE WHEN status = 'PLANNED' THEN updated_at END) AS attempts,
         bool_or(coalesce(legal_hold, false)) AS legal_hold
  FROM archive_ledger GROUP BY archive_batch_id
), latest_status AS (
  SELECT archive_batch_id, l.source_system AS source_system, l.source_entity AS source_entity, l.low_watermark AS low_watermark,
         l.high_watermark AS high_watermark, l.status AS status, l.updated_at AS updated_at, attempts, legal_hold
  FROM latest
),
b AS (SELECT archive_batch_id FROM latest_status WHERE source_entity = 'orders' AND status IN ('COMPLETED', 'PURGE_PARTIAL')),
k AS (SELECT a.archive_batch_id, a.order_id, max(a.updated_at_utc) AS v FROM order_archive a JOIN b ON a.archive_batch_id = b.archive_batch_id GROUP BY 1, 2),
o AS (SELECT k.archive_batch_id,
        CASE WHEN p.order_id IS NULL THEN 'deleted' WHEN p.updated_at_utc IS DISTINCT FROM k.v THEN 'conflict' ELSE 'pending' END AS outcome
      FROM k LEFT JOIN purchase_orders p ON k.order_id = p.order_id)
SELECT b.archive_batch_id,
  count(o.outcome) FILTER (WHERE o.outcome = 'deleted') AS deleted,
  count(o.outcome) FILTER (WHERE o.outcome = 'conflict') AS conflicts,
  count(o.outcome) FILTER (WHERE o.outcome = 'pending') AS pending
FROM b LEFT JOIN o ON b.archive_batch_id = o.archive_batch_id GROUP BY b.archive_batch_id
