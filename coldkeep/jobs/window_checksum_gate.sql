WITH s AS (SELECT * FROM purchase_orders WHERE closed_at_utc > TIMESTAMPTZ '2026-03-03 00:00:00+00' AND closed_at_utc <= TIMESTAMPTZ '2026-04-01 00:00:00+00'),
a AS (SELECT DISTINCT order_id, customer_id, status, amount, currency, created_at_utc, closed_at_utc, updated_at_utc FROM order_archive
      WHERE closed_at_utc > TIMESTAMPTZ '2026-03-03 00:00:00+00' AND closed_at_utc <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
        AND order_id IN (SELECT order_id FROM s)),
h AS (
  SELECT CAST(closed_at_utc AT TIME ZONE 'UTC' AS DATE) AS closed_date, side,
    CAST(CAST(('0x' || substr(md5(concat_ws('|', coalesce(order_id, '\N'), coalesce(customer_id, '\N'), coalesce(status, '\N'),
      coalesce(CAST(amount AS VARCHAR), '\N'), coalesce(currency, '\N'), coalesce(CAST(epoch_us(created_at_utc) AS VARCHAR), '\N'),
      coalesce(CAST(epoch_us(closed_at_utc) AS VARCHAR), '\N'), coalesce(CAST(epoch_us(updated_at_utc) AS VARCHAR), '\N'))), 1, 15)) AS UBIGINT) AS DECIMAL(38,0)) AS hv
  FROM (SELECT *, 1 AS side FROM s UNION ALL SELECT *, 0 AS side FROM a)
)
SELECT closed_date, CAST(sum(side) AS BIGINT) AS source_rows, CAST(sum(1 - side) AS BIGINT) AS archive_rows,
  CAST(coalesce(sum(hv) FILTER (WHERE side = 1), 0) AS DECIMAL(38,0)) AS source_checksum,
  CAST(coalesce(sum(hv) FILTER (WHERE side = 0), 0) AS DECIMAL(38,0)) AS archive_checksum,
  sum(side) = sum(1 - side) AND coalesce(sum(hv) FILTER (WHERE side = 1), 0) = coalesce(sum(hv) FILTER (WHERE side = 0), 0) AS matched
FROM h GROUP BY closed_date
