SELECT DISTINCT a.order_id, a.customer_id, a.status, a.amount, a.currency, a.created_at_utc, a.closed_at_utc, a.updated_at_utc, a.archive_batch_id,
  CASE WHEN a.order_id IN (SELECT order_id FROM purchase_orders) THEN 'live_exists'
       WHEN a.customer_id NOT IN (SELECT customer_id FROM shoppers) THEN 'no_customer' ELSE 'ok' END AS conflict
FROM order_archive a WHERE a.year = '2025' AND a.month = '12' AND a.day = '10'
