WITH b AS (SELECT DISTINCT archive_batch_id FROM archive_ledger WHERE source_entity = 'orders' AND status = 'PUBLISHED'),
r AS (
  SELECT archive_batch_id,
    arg_max(struct_pack(r := TRY_CAST(control_totals['row_count'] AS BIGINT), a := TRY_CAST(control_totals['amount_sum'] AS DECIMAL(38,2))),
            struct_pack(u := updated_at,
                        s := coalesce(list_position(['PLANNED','INGESTING','INGESTED','VALIDATING','FAILED','VALIDATION_FAILED','PUBLISHED','GRACE_PERIOD','PURGING','PURGE_PARTIAL','COMPLETED'], status), 0),
                        r := TRY_CAST(control_totals['row_count'] AS BIGINT), a := TRY_CAST(control_totals['amount_sum'] AS DECIMAL(38,2)))) AS v
  FROM archive_ledger
  WHERE source_entity = 'orders' AND (control_totals['row_count'] IS NOT NULL OR control_totals['amount_sum'] IS NOT NULL)
  GROUP BY archive_batch_id
),
h AS (SELECT archive_batch_id, count(*) AS n, CAST(sum(amount) AS DECIMAL(38,2)) AS amt FROM order_archive GROUP BY 1)
SELECT b.archive_batch_id, r.v.r AS reported_rows, CAST(coalesce(h.n, 0) AS BIGINT) AS archive_rows, r.v.a AS reported_amount,
  CAST(coalesce(h.amt, 0) AS DECIMAL(38,2)) AS archive_amount,
  coalesce(r.v.r = coalesce(h.n, 0) AND r.v.a = coalesce(h.amt, 0), false) AS matched
FROM b LEFT JOIN r ON b.archive_batch_id = r.archive_batch_id LEFT JOIN h ON b.archive_batch_id = h.archive_batch_id
