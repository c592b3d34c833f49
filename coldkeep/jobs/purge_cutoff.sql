WITH p AS (SELECT order_id, order_id IN (SELECT order_id FROM order_archive) AS arc FROM purchase_orders
                   WHERE closed_at_utc IS NOT NULL AND closed_at_utc <= TIMESTAMPTZ '2025-12-03 13:27:11+00'),
c AS (SELECT l.order_item_id, l.order_id,
             CASE WHEN p.arc AND l.order_item_id IN (SELECT order_item_id FROM order_line_archive) THEN 'delete' ELSE 'skip' END AS action
      FROM order_lines l JOIN p ON l.order_id = p.order_id),
pa AS (SELECT p.order_id, CASE WHEN p.arc AND NOT EXISTS (SELECT 1 FROM c WHERE c.order_id = p.order_id AND c.action = 'skip') THEN 'delete' ELSE 'skip' END AS action FROM p),
manifest AS (
  SELECT 'purchase_orders' AS table_name, order_id AS row_key, order_id, action FROM pa
  UNION ALL SELECT 'order_lines', CAST(order_item_id AS VARCHAR), order_id, action FROM c
) SELECT * FROM manifest
