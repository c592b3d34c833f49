WITH arc AS (
  SELECT order_item_id, min(struct_pack(y := year, m := month, d := day, o := order_id, s := sku, q := quantity, p := unit_price)) AS c
  FROM order_line_archive GROUP BY order_item_id
), lines AS (
  SELECT c.o AS order_id, c.s AS sku, c.q AS quantity, c.p AS unit_price, c.y || '-' || c.m AS month FROM arc
  UNION ALL
  SELECT l.order_id, l.sku, l.quantity, l.unit_price, strftime(p.closed_at_utc AT TIME ZONE 'UTC', '%Y-%m')
  FROM order_lines l JOIN purchase_orders p ON l.order_id = p.order_id
  WHERE p.closed_at_utc IS NOT NULL AND l.order_item_id NOT IN (SELECT order_item_id FROM order_line_archive)
)
SELECT sku, month, CAST(sum(quantity) AS BIGINT) AS units, CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT order_id) AS orders
FROM lines GROUP BY sku, month
