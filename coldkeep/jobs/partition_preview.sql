SELECT * FROM order_archive WHERE year = '2026' AND month = '03' AND day = '15'
ORDER BY order_id, archive_batch_id, updated_at_utc, amount, customer_id, status, currency, created_at_utc, closed_at_utc, year, month, day LIMIT 20
