SELECT l.order_item_id, l.order_id, l.sku, l.quantity, l.unit_price, strftime(p.closed_at_utc AT TIME ZONE 'UTC', '%Y') AS year, strftime(p.closed_at_utc AT TIME ZONE 'UTC', '%m') AS month, strftime(p.closed_at_utc AT TIME ZONE 'UTC', '%d') AS day
FROM order_lines l JOIN purchase_orders p ON l.order_id = p.order_id
WHERE p.closed_at_utc > TIMESTAMPTZ '2026-03-26 00:00:00+00' AND p.closed_at_utc <= TIMESTAMPTZ '2026-04-02 00:00:00+00'
