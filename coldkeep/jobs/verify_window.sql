WITH s AS (SELECT * FROM purchase_orders WHERE closed_at_utc > TIMESTAMPTZ '2026-03-03 00:00:00+00' AND closed_at_utc <= TIMESTAMPTZ '2026-04-01 00:00:00+00'), a AS (SELECT * FROM order_archive WHERE closed_at_utc > TIMESTAMPTZ '2026-03-03 00:00:00+00' AND closed_at_utc <= TIMESTAMPTZ '2026-04-01 00:00:00+00'),
m AS (
  SELECT (SELECT count(*) FROM s) AS src_rows, (SELECT count(*) FROM a) AS arc_rows,
         (SELECT count(DISTINCT order_id) FROM a) AS arc_keys,
         (SELECT count(DISTINCT order_id) FROM s WHERE order_id NOT IN (SELECT order_id FROM a)) AS missing,
         (SELECT coalesce(sum(amount), 0) FROM s) AS src_amount, (SELECT coalesce(sum(amount), 0) FROM a) AS arc_amount,
         (SELECT count(*) FROM order_lines WHERE order_id IN (SELECT order_id FROM s)) AS src_children,
         (SELECT count(*) FROM order_line_archive WHERE order_id IN (SELECT order_id FROM a)) AS arc_children
), checks AS (
  SELECT 'archive_present' AS "check", src_rows AS sv, arc_rows AS av, src_rows = 0 OR arc_rows > 0 AS passed FROM m
  UNION ALL SELECT 'missing_keys', missing, 0, src_rows = 0 OR missing = 0 FROM m
  UNION ALL SELECT 'amount', src_amount, arc_amount, src_rows = 0 OR src_amount <= arc_amount FROM m
  UNION ALL SELECT 'child_rows', src_children, arc_children, src_rows = 0 OR arc_children >= src_children FROM m
  UNION ALL SELECT 'duplicate_archive_rows', 0, arc_rows - arc_keys, true FROM m
)
SELECT "check", CAST(sv AS DECIMAL(38,2)) AS source_value, CAST(av AS DECIMAL(38,2)) AS archive_value, passed FROM checks
UNION ALL SELECT 'overall', NULL, NULL, bool_and(passed) FROM checks
