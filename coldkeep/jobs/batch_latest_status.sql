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
) SELECT * FROM latest_status
