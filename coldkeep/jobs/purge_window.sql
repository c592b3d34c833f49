WITH p AS (SELECT * FROM purchase_orders WHERE closed_at_utc > TIMESTAMPTZ '2026-03-03 00:00:00+00' AND closed_at_utc <= TIMESTAMPTZ '2026-04-01 00:00:00+00'),
c0 AS (SELECT l.*, EXISTS (SELECT 1 FROM order_line_archive a WHERE a.order_item_id = l.order_item_id AND a.order_id = l.order_id
                             AND a.sku = l.sku AND a.quantity = l.quantity AND a.unit_price = l.unit_price) AS ok
       FROM order_lines l WHERE l.order_id IN (SELECT order_id FROM p)),
pa AS (SELECT p.order_id,
         CASE WHEN p.order_id IN (SELECT order_id FROM order_archive)
                   AND NOT EXISTS (SELECT 1 FROM order_archive a WHERE a.order_id = p.order_id AND a.amount IS NOT DISTINCT FROM p.amount
                                   AND a.updated_at_utc IS NOT DISTINCT FROM p.updated_at_utc) THEN 'conflict'
              WHEN p.order_id NOT IN (SELECT order_id FROM order_archive) OR EXISTS (SELECT 1 FROM c0 WHERE c0.order_id = p.order_id AND NOT c0.ok) THEN 'skip'
              ELSE 'delete' END AS action
       FROM p)
SELECT 'purchase_orders' AS table_name, order_id AS row_key, order_id, action FROM pa
UNION ALL
SELECT 'order_lines', CAST(c0.order_item_id AS VARCHAR), c0.order_id, CASE WHEN c0.ok AND pa.action = 'delete' THEN 'delete' ELSE 'skip' END
FROM c0 JOIN pa ON c0.order_id = pa.order_id
