SELECT 'purchase_orders' AS table_name, count(*) AS rows, count(DISTINCT order_id) AS keys, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount_sum, min(closed_at_utc) AS min_closed_at, max(closed_at_utc) AS max_closed_at FROM purchase_orders UNION ALL SELECT 'order_archive', count(*) AS rows, count(DISTINCT order_id) AS keys, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount_sum, min(closed_at_utc) AS min_closed_at, max(closed_at_utc) AS max_closed_at FROM order_archive
