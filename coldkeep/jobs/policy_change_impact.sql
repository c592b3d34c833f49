WITH hot_cold AS (
  SELECT order_id, customer_id, status, amount, currency, created_at_utc, closed_at_utc, updated_at_utc, 'hot' AS origin FROM purchase_orders
  UNION ALL
  SELECT order_id, customer_id, status, amount, currency, created_at_utc, closed_at_utc, updated_at_utc, 'cold' AS origin FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at_utc DESC NULLS LAST, archive_batch_id DESC NULLS LAST, amount DESC NULLS LAST,
                                 customer_id DESC, status DESC, currency DESC, created_at_utc DESC, closed_at_utc DESC, year DESC, month DESC, day DESC) AS rn
    FROM order_archive WHERE order_id NOT IN (SELECT order_id FROM purchase_orders)) WHERE rn = 1
), now AS (
  SELECT hot_retention_days AS days FROM retention_policies WHERE source_entity = 'orders' AND effective_from <= TIMESTAMPTZ '2025-05-01 00:00:00+00' ORDER BY effective_from DESC LIMIT 1
), following AS (
  SELECT hot_retention_days AS days, effective_from AS starts FROM retention_policies WHERE source_entity = 'orders' AND effective_from > TIMESTAMPTZ '2025-05-01 00:00:00+00' ORDER BY effective_from LIMIT 1
), judged AS (
  SELECT h.*, closed_at_utc <= starts - to_days(now.days) AS old_ok, closed_at_utc <= starts - to_days(following.days) AS new_ok
  FROM hot_cold h, now, following WHERE closed_at_utc IS NOT NULL
)
SELECT CAST(closed_at_utc AT TIME ZONE 'UTC' AS DATE) AS closed_date, CASE WHEN old_ok THEN 'withheld' ELSE 'released' END AS change,
  count(*) AS orders, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount
FROM judged WHERE old_ok <> new_ok GROUP BY ALL
