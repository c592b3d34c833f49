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
e AS (SELECT source_table, export_id, max(export_type) AS export_type, min(export_from) AS export_from, max(export_to) AS export_to,
             count(DISTINCT (file_key, line_no)) AS lines
      FROM kv_export_lines GROUP BY source_table, export_id),
b AS (SELECT source_system, low_watermark, high_watermark, status, updated_at,
             status IN ('PUBLISHED', 'GRACE_PERIOD', 'PURGING', 'PURGE_PARTIAL', 'COMPLETED') AS published
      FROM latest_status WHERE source_entity = 'kv_orders'),
m AS (SELECT e.*, b.status, b.updated_at, b.published FROM e LEFT JOIN b
      ON e.source_table = b.source_system AND e.export_to = b.high_watermark AND e.export_from IS NOT DISTINCT FROM b.low_watermark)
SELECT source_table, export_id, export_type, export_from, export_to, lines,
       arg_max(status, struct_pack(p := published, u := updated_at, s := status)) AS batch_status
FROM m GROUP BY source_table, export_id, export_type, export_from, export_to, lines
HAVING NOT coalesce(bool_or(published), false)
