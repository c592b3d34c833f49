WITH w AS (SELECT source_table, export_id, min(export_from) AS export_from, max(export_to) AS export_to, 0 AS is_full FROM kv_export_lines
              WHERE export_type = 'INCREMENTAL' GROUP BY source_table, export_id
              UNION ALL SELECT source_table, NULL, NULL, max(export_to), 1 FROM kv_export_lines WHERE export_type = 'FULL' GROUP BY source_table),
s AS (SELECT *, max(export_to) OVER (PARTITION BY source_table ORDER BY is_full DESC, export_from NULLS LAST, export_to NULLS LAST, export_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_to FROM w)
SELECT source_table, export_id, CASE WHEN export_from > previous_to THEN 'gap' ELSE 'overlap' END AS kind, export_from, previous_to
FROM s WHERE is_full = 0 AND previous_to IS NOT NULL AND export_from <> previous_to
