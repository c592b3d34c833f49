WITH c AS (SELECT TIMESTAMPTZ '2026-07-01 00:00:00+00' - to_days((SELECT hot_retention_days FROM retention_policies WHERE source_entity = 'orders' AND effective_from <= TIMESTAMPTZ '2026-07-01 00:00:00+00' ORDER BY effective_from DESC LIMIT 1)) AS cutoff, to_days((SELECT grace_period_days FROM retention_policies WHERE source_entity = 'orders' AND effective_from <= TIMESTAMPTZ '2026-07-01 00:00:00+00' ORDER BY effective_from DESC LIMIT 1)) AS grace)
SELECT p.order_id,
  CASE WHEN NOT (upper(trim(p.status)) IN ('CLOSED', 'CANCELLED') AND p.closed_at_utc IS NOT NULL) OR p.closed_at_utc > c.cutoff THEN 'hot'
       WHEN p.order_id NOT IN (SELECT order_id FROM order_archive) OR p.closed_at_utc > c.cutoff - c.grace THEN 'cooling'
       ELSE 'archived' END AS state
FROM purchase_orders p, c
