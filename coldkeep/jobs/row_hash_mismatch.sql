WITH s AS (SELECT * FROM purchase_orders WHERE closed_at_utc > TIMESTAMPTZ '2026-03-03 00:00:00+00' AND closed_at_utc <= TIMESTAMPTZ '2026-04-01 00:00:00+00')
SELECT s.order_id, CASE WHEN s.order_id IN (SELECT order_id FROM order_archive) THEN 'changed' ELSE 'missing' END AS reason
FROM s WHERE NOT EXISTS (
  SELECT 1 FROM order_archive a WHERE a.order_id = s.order_id AND a.customer_id IS NOT DISTINCT FROM s.customer_id
   AND a.status IS NOT DISTINCT FROM s.status AND a.amount IS NOT DISTINCT FROM s.amount AND a.currency IS NOT DISTINCT FROM s.currency
   AND a.created_at_utc IS NOT DISTINCT FROM s.created_at_utc AND a.closed_at_utc IS NOT DISTINCT FROM s.closed_at_utc
   AND a.updated_at_utc IS NOT DISTINCT FROM s.updated_at_utc)
