SELECT upper(trim(status)) AS status, count(*) AS total_orders, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS total_amount
FROM purchase_orders WHERE closed_at_utc IS NOT NULL AND closed_at_utc <= TIMESTAMPTZ '2026-04-02 00:00:00+00' AND strftime(closed_at_utc AT TIME ZONE 'UTC', '%Y-%m') = '2026-03'
GROUP BY 1
