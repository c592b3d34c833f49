SELECT l.order_item_id, l.order_id FROM order_lines l
WHERE l.order_id IN (SELECT order_id FROM (SELECT * FROM purchase_orders WHERE closed_at_utc > TIMESTAMPTZ '2026-03-03 00:00:00+00' AND closed_at_utc <= TIMESTAMPTZ '2026-04-01 00:00:00+00') s)
  AND NOT EXISTS (SELECT 1 FROM order_line_archive a WHERE a.order_item_id = l.order_item_id AND a.order_id = l.order_id
                  AND a.sku = l.sku AND a.quantity = l.quantity AND a.unit_price = l.unit_price)
