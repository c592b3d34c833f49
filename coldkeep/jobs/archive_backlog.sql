SELECT CAST(closed_at_utc AT TIME ZONE 'UTC' AS DATE) AS closed_date, count(*) AS backlog_rows,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS backlog_amount, min(closed_at_utc) AS oldest_closed_at
FROM purchase_orders WHERE closed_at_utc IS NOT NULL AND closed_at_utc <= TIMESTAMPTZ '2026-04-02 00:00:00+00' AND order_id NOT IN (SELECT order_id FROM order_archive)
GROUP BY 1
