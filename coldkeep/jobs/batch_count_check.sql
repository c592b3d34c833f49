WITH b AS (SELECT DISTINCT archive_batch_id FROM archive_ledger WHERE source_entity = 'orders' AND status = 'PUBLISHED'),
r AS (SELECT archive_batch_id, arg_max(archive_record_count, struct_pack(u := updated_at, c := archive_record_count)) AS reported_rows
      FROM archive_ledger WHERE source_entity = 'orders' AND archive_record_count IS NOT NULL GROUP BY 1),
h AS (SELECT archive_batch_id, count(*) AS n FROM order_archive GROUP BY 1)
SELECT b.archive_batch_id, r.reported_rows, coalesce(h.n, 0) AS archive_rows, coalesce(r.reported_rows = coalesce(h.n, 0), false) AS matched
FROM b LEFT JOIN r ON b.archive_batch_id = r.archive_batch_id LEFT JOIN h ON b.archive_batch_id = h.archive_batch_id
