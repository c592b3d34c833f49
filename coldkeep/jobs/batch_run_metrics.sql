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
pb AS (SELECT archive_batch_id, min(updated_at) FILTER (WHERE status = 'PLANNED') AS started_at,
              min(updated_at) FILTER (WHERE status = 'PUBLISHED') AS published_at,
              count(DISTINCT CASE WHEN status IN ('FAILED', 'VALIDATION_FAILED') THEN updated_at END) AS failed_attempts
       FROM archive_ledger GROUP BY 1),
b AS (SELECT l.source_system, l.source_entity, l.status, pb.* FROM latest_status l JOIN pb ON l.archive_batch_id = pb.archive_batch_id)
SELECT source_system, source_entity, strftime(started_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS batches,
  count(*) FILTER (WHERE status IN ('PUBLISHED','GRACE_PERIOD','PURGING','PURGE_PARTIAL','COMPLETED')) AS succeeded,
  CAST(sum(failed_attempts) AS BIGINT) AS failed_attempts,
  count(*) FILTER (WHERE status IN ('PUBLISHED','GRACE_PERIOD','PURGING','PURGE_PARTIAL','COMPLETED')) / count(*) AS success_rate,
  avg(epoch(published_at) - epoch(started_at)) AS avg_publish_seconds,
  max(published_at) AS last_published_at
FROM b GROUP BY 1, 2, 3
