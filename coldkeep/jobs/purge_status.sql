SELECT 'purchase_orders' AS table_name, count(*) AS total_rows,
  count(*) FILTER (WHERE closed_at_utc IS NOT NULL AND closed_at_utc <= TIMESTAMPTZ '2025-12-03 13:27:11+00') AS remaining_in_cutoff FROM purchase_orders
UNION ALL
SELECT 'order_lines', count(*), count(*) FILTER (WHERE order_id IN (SELECT order_id FROM purchase_orders WHERE closed_at_utc IS NOT NULL AND closed_at_utc <= TIMESTAMPTZ '2025-12-03 13:27:11+00')) FROM order_lines
