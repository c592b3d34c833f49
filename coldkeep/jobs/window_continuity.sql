WITH w AS (SELECT DISTINCT source_system, source_entity, archive_batch_id, low_watermark, high_watermark FROM archive_ledger),
p AS (SELECT *, max(high_watermark) OVER (PARTITION BY source_system, source_entity ORDER BY low_watermark ASC NULLS FIRST, high_watermark, archive_batch_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_high FROM w),
k AS (SELECT *, CASE WHEN high_watermark <= previous_high THEN 'nested'
                     WHEN low_watermark IS NULL OR low_watermark < previous_high THEN 'overlap'
                     WHEN low_watermark > previous_high THEN 'gap' END AS kind
      FROM p WHERE previous_high IS NOT NULL)
SELECT source_system, source_entity, archive_batch_id, kind, low_watermark, high_watermark, previous_high FROM k WHERE kind IS NOT NULL
