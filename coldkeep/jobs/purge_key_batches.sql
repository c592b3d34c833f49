SELECT order_id, CAST((row_number() OVER (ORDER BY order_id) - 1) // 500 AS BIGINT) AS batch_no
FROM (SELECT * FROM purchase_orders WHERE closed_at_utc IS NOT NULL AND closed_at_utc <= TIMESTAMPTZ '2026-04-02 00:00:00+00') e WHERE order_id IN (SELECT order_id FROM order_archive)
