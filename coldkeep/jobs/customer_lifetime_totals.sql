WITH hot_cold AS (
  SELECT order_id, customer_id, status, amount, currency, created_at_utc, closed_at_utc, updated_at_utc, 'hot' AS origin FROM purchase_orders
  UNION ALL
  SELECT order_id, customer_id, status, amount, currency, created_at_utc, closed_at_utc, updated_at_utc, 'cold' AS origin FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at_utc DESC NULLS LAST, archive_batch_id DESC NULLS LAST, amount DESC NULLS LAST,
                                 customer_id DESC, status DESC, currency DESC, created_at_utc DESC, closed_at_utc DESC, year DESC, month DESC, day DESC) AS rn
    FROM order_archive WHERE order_id NOT IN (SELECT order_id FROM purchase_orders)) WHERE rn = 1
)
SELECT customer_id, currency, count(*) AS orders,
  count(*) FILTER (WHERE upper(trim(status)) = 'CLOSED') AS closed_orders,
  CAST(coalesce(sum(amount) FILTER (WHERE upper(trim(status)) = 'CLOSED'), 0) AS DECIMAL(38,2)) AS closed_amount,
  min(created_at_utc) AS first_order_at, max(closed_at_utc) AS last_closed_at
FROM hot_cold GROUP BY customer_id, currency
