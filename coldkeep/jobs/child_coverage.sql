WITH sd AS (SELECT CAST(p.closed_at_utc AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n FROM order_lines l JOIN (SELECT * FROM purchase_orders WHERE closed_at_utc > TIMESTAMPTZ '2026-03-03 00:00:00+00' AND closed_at_utc <= TIMESTAMPTZ '2026-04-01 00:00:00+00') p ON l.order_id = p.order_id GROUP BY 1),
ap AS (SELECT order_id, min(CAST(closed_at_utc AT TIME ZONE 'UTC' AS DATE)) AS day FROM (SELECT * FROM order_archive WHERE closed_at_utc > TIMESTAMPTZ '2026-03-03 00:00:00+00' AND closed_at_utc <= TIMESTAMPTZ '2026-04-01 00:00:00+00') x GROUP BY order_id),
ad AS (SELECT ap.day, count(*) AS n FROM order_line_archive l JOIN ap ON l.order_id = ap.order_id GROUP BY 1)
SELECT coalesce(sd.day, ad.day) AS day, coalesce(sd.n, 0) AS source_children, coalesce(ad.n, 0) AS archived_children,
       coalesce(ad.n, 0) >= coalesce(sd.n, 0) AS passed
FROM sd FULL OUTER JOIN ad ON sd.day = ad.day
