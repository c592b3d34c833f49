SELECT order_id, archive_batch_id, year, month, day, CAST(closed_at_utc AT TIME ZONE 'UTC' AS DATE) AS expected_date FROM order_archive
WHERE closed_at_utc IS NULL OR year <> strftime(closed_at_utc AT TIME ZONE 'UTC', '%Y') OR month <> strftime(closed_at_utc AT TIME ZONE 'UTC', '%m') OR day <> strftime(closed_at_utc AT TIME ZONE 'UTC', '%d')
