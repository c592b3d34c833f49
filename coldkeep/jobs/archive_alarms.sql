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
), gaps AS (
  SELECT archive_batch_id, min(previous_high) AS since FROM (WITH w AS (SELECT DISTINCT source_system, source_entity, archive_batch_id, low_watermark, high_watermark FROM archive_ledger),
p AS (SELECT *, max(high_watermark) OVER (PARTITION BY source_system, source_entity ORDER BY low_watermark ASC NULLS FIRST, high_watermark, archive_batch_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_high FROM w),
k AS (SELECT *, CASE WHEN high_watermark <= previous_high THEN 'nested'
                     WHEN low_watermark IS NULL OR low_watermark < previous_high THEN 'overlap'
                     WHEN low_watermark > previous_high THEN 'gap' END AS kind
      FROM p WHERE previous_high IS NOT NULL)
SELECT source_system, source_entity, archive_batch_id, kind, low_watermark, high_watermark, previous_high FROM k WHERE kind IS NOT NULL) WHERE kind = 'gap' GROUP BY ALL
), counted AS (
  SELECT archive_batch_id, updated_at AS since FROM archive_ledger l
  WHERE source_record_count <> archive_record_count
    AND updated_at = (SELECT max(updated_at) FROM archive_ledger m WHERE m.archive_batch_id = l.archive_batch_id
                      AND source_record_count IS NOT NULL AND archive_record_count IS NOT NULL)
), purging AS (
  SELECT archive_batch_id, min(updated_at) AS since FROM archive_ledger WHERE status = 'PURGING' GROUP BY ALL
), unsafe AS (
  SELECT * FROM purging p
  WHERE NOT EXISTS (FROM archive_ledger l WHERE l.archive_batch_id = p.archive_batch_id AND status = 'PUBLISHED' AND updated_at < p.since)
     OR EXISTS (FROM archive_ledger l WHERE l.archive_batch_id = p.archive_batch_id AND legal_hold)
), of_batches AS (
  SELECT 'failed' AS alarm, archive_batch_id, updated_at AS since FROM latest_status WHERE status IN ('FAILED', 'VALIDATION_FAILED')
  UNION SELECT 'count_mismatch', * FROM counted UNION SELECT 'gap', * FROM gaps UNION SELECT 'unsafe_purge', * FROM unsafe
)
SELECT alarm, source_system, source_entity, archive_batch_id, since FROM of_batches JOIN latest_status USING (archive_batch_id)
UNION ALL
SELECT 'stale', source_system, source_entity, NULL, max(updated_at) FILTER (status = 'PUBLISHED') AS last FROM archive_ledger
GROUP BY source_system, source_entity
HAVING last IS NULL OR last < TIMESTAMPTZ '2026-07-01 12:00:00+00' - CASE WHEN source_entity = 'orders' THEN INTERVAL 1 DAY ELSE INTERVAL 7 DAY END
