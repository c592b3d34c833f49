WITH s AS (SELECT * FROM purchase_orders WHERE closed_at_utc IS NOT NULL AND closed_at_utc <= TIMESTAMPTZ '2025-12-03 13:27:11+00'),
a AS (SELECT * FROM order_archive WHERE closed_at_utc IS NOT NULL AND closed_at_utc <= TIMESTAMPTZ '2025-12-03 13:27:11+00'),
t AS (
  SELECT (SELECT count(*) FROM s) AS source_rows, (SELECT count(DISTINCT order_id) FROM s) AS source_keys,
         (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) FROM s) AS source_amount,
         (SELECT count(*) FROM a) AS archive_rows, (SELECT count(DISTINCT order_id) FROM a) AS archive_keys,
         (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) FROM a) AS archive_amount,
         (SELECT count(DISTINCT order_id) FROM s WHERE order_id NOT IN (SELECT order_id FROM a)) AS missing_keys
)
SELECT TIMESTAMPTZ '2025-12-03 13:27:11+00' AS cutoff, source_rows, source_keys, source_amount, archive_rows, archive_keys, archive_amount,
       archive_rows - archive_keys AS duplicate_archive_rows, missing_keys,
       missing_keys = 0 AND (archive_rows > 0 OR source_rows = 0) AND source_amount <= archive_amount AS ok
FROM t
