SELECT order_id, customer_id, status, amount, currency, created_at_utc, closed_at_utc, updated_at_utc FROM purchase_orders WHERE closed_at_utc IS NOT NULL AND closed_at_utc <= TIMESTAMPTZ '2026-04-02 00:00:00+00'
