SELECT DISTINCT order_id FROM (SELECT * FROM purchase_orders WHERE closed_at_utc > TIMESTAMPTZ '2026-03-03 00:00:00+00' AND closed_at_utc <= TIMESTAMPTZ '2026-04-01 00:00:00+00') s WHERE order_id NOT IN (SELECT order_id FROM order_archive)
