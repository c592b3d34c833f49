SELECT * FROM order_archive
WHERE year || '-' || month || '-' || day BETWEEN '2026-03-03' AND '2026-04-01'
  AND closed_at_utc > TIMESTAMPTZ '2026-03-03 00:00:00+00' AND closed_at_utc <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
