WITH e AS (SELECT * FROM purchase_orders WHERE closed_at_utc IS NOT NULL
                  AND closed_at_utc <= TIMESTAMPTZ '2026-07-01 00:00:00+00' - to_days((SELECT hot_retention_days FROM retention_policies WHERE source_entity = 'orders' AND effective_from <= TIMESTAMPTZ '2026-07-01 00:00:00+00' ORDER BY effective_from DESC LIMIT 1))),
held AS (SELECT DISTINCT upper(trim(customer_id)) AS c FROM legal_holds WHERE (placed_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' AND (released_at IS NULL OR released_at > TIMESTAMPTZ '2026-07-01 00:00:00+00')) AND (source_entity IS NULL OR source_entity = 'orders')),
pub AS (SELECT archive_batch_id, min(updated_at) AS first_pub FROM archive_ledger WHERE status = 'PUBLISHED' GROUP BY 1),
eq AS (SELECT a.order_id, a.archive_batch_id, pub.first_pub FROM order_archive a JOIN e ON a.order_id = e.order_id
       AND a.amount IS NOT DISTINCT FROM e.amount AND a.updated_at_utc IS NOT DISTINCT FROM e.updated_at_utc
       LEFT JOIN pub ON a.archive_batch_id = pub.archive_batch_id)
SELECT e.order_id, e.updated_at_utc AS version,
  CASE WHEN upper(trim(e.customer_id)) IN (SELECT c FROM held) THEN 'hold'
       WHEN e.order_id NOT IN (SELECT order_id FROM order_archive) THEN 'not_archived'
       WHEN e.order_id NOT IN (SELECT order_id FROM eq) THEN 'conflict'
       WHEN NOT EXISTS (SELECT 1 FROM eq WHERE eq.order_id = e.order_id
                        AND eq.first_pub <= TIMESTAMPTZ '2026-07-01 00:00:00+00' - to_days((SELECT grace_period_days FROM retention_policies WHERE source_entity = 'orders' AND effective_from <= TIMESTAMPTZ '2026-07-01 00:00:00+00' ORDER BY effective_from DESC LIMIT 1))) THEN 'grace'
       ELSE 'delete' END AS action
FROM e
