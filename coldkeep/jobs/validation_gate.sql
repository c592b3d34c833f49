WITH s AS (SELECT upper(trim(status)) AS status, currency, CAST(closed_at_utc AT TIME ZONE 'UTC' AS DATE) AS closed_date,
                  count(*) AS n, sum(amount) AS amt FROM (SELECT * FROM purchase_orders WHERE closed_at_utc > TIMESTAMPTZ '2026-03-03 00:00:00+00' AND closed_at_utc <= TIMESTAMPTZ '2026-04-01 00:00:00+00') x GROUP BY ALL),
a AS (SELECT upper(trim(status)) AS status, currency, CAST(closed_at_utc AT TIME ZONE 'UTC' AS DATE) AS closed_date,
             count(*) AS n, sum(amount) AS amt FROM (SELECT * FROM order_archive WHERE closed_at_utc > TIMESTAMPTZ '2026-03-03 00:00:00+00' AND closed_at_utc <= TIMESTAMPTZ '2026-04-01 00:00:00+00') y GROUP BY ALL)
SELECT coalesce(s.status, a.status) AS status, coalesce(s.currency, a.currency) AS currency, coalesce(s.closed_date, a.closed_date) AS closed_date,
       coalesce(s.n, 0) AS source_rows, coalesce(a.n, 0) AS archive_rows,
       CAST(coalesce(s.amt, 0) AS DECIMAL(38,2)) AS source_amount, CAST(coalesce(a.amt, 0) AS DECIMAL(38,2)) AS archive_amount,
       coalesce(s.n, 0) = coalesce(a.n, 0) AND coalesce(s.amt, 0) = coalesce(a.amt, 0) AS matched
FROM s FULL OUTER JOIN a ON s.status IS NOT DISTINCT FROM a.status AND s.currency IS NOT DISTINCT FROM a.currency AND s.closed_date = a.closed_date
