SELECT order_id, customer_id, status, amount, currency, created_at_utc, closed_at_utc, updated_at_utc, strftime(closed_at_utc AT TIME ZONE 'UTC', '%Y') AS year, strftime(closed_at_utc AT TIME ZONE 'UTC', '%m') AS month, strftime(closed_at_utc AT TIME ZONE 'UTC', '%d') AS day FROM purchase_orders WHERE closed_at_utc IS NOT NULL AND closed_at_utc <= TIMESTAMPTZ '2025-12-03 13:27:11+00'
