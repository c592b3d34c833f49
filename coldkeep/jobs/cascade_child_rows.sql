SELECT order_item_id, order_id, CASE WHEN order_id IN (SELECT order_id FROM (SELECT * FROM purchase_orders WHERE closed_at_utc IS NOT NULL AND closed_at_utc <= TIMESTAMPTZ '2026-04-02 00:00:00+00') e WHERE order_id IN (SELECT order_id FROM order_archive)) THEN 'remove' ELSE 'keep' END AS fate FROM order_lines
