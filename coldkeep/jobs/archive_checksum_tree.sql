WITH b AS (SELECT order_id, customer_id, status, amount, currency, created_at_utc, closed_at_utc, updated_at_utc, archive_batch_id, year, month, day, count(*) AS n FROM order_archive GROUP BY ALL),
a AS (SELECT order_id, customer_id, status, amount, currency, created_at_utc, closed_at_utc, updated_at_utc, archive_batch_id, year, month, day, count(*) AS n FROM order_archive_rewrite GROUP BY ALL),
orders AS (
  SELECT year, month, day, order_id, sum(nb) AS nb, sum(na) AS na, bool_and(nb = na) AS ok
  FROM (SELECT order_id, customer_id, status, amount, currency, created_at_utc, closed_at_utc, updated_at_utc, archive_batch_id, year, month, day, sum(nb) AS nb, sum(na) AS na
        FROM (SELECT * EXCLUDE (n), n AS nb, 0 AS na FROM b UNION ALL SELECT * EXCLUDE (n), 0 AS nb, n AS na FROM a) GROUP BY ALL)
  GROUP BY ALL
),
days AS (SELECT year, month, day, sum(nb) AS nb, sum(na) AS na, bool_and(ok) AS ok FROM orders GROUP BY ALL),
months AS (SELECT year, month, sum(nb) AS nb, sum(na) AS na, bool_and(ok) AS ok FROM days GROUP BY ALL),
years AS (SELECT year, sum(nb) AS nb, sum(na) AS na, bool_and(ok) AS ok FROM months GROUP BY ALL),
whole AS (SELECT coalesce(sum(nb), 0) AS nb, coalesce(sum(na), 0) AS na, coalesce(bool_and(ok), true) AS ok FROM years)
SELECT 'archive' AS level, NULL AS year, NULL AS month, NULL AS day, NULL AS order_id, nb AS rows_before, na AS rows_after, ok AS matched FROM whole
UNION ALL SELECT 'year', year, NULL, NULL, NULL, nb, na, ok FROM years WHERE NOT (SELECT ok FROM whole)
UNION ALL SELECT 'month', m.year, m.month, NULL, NULL, m.nb, m.na, m.ok FROM months m JOIN years y USING (year) WHERE NOT y.ok
UNION ALL SELECT 'day', d.year, d.month, d.day, NULL, d.nb, d.na, d.ok FROM days d JOIN months m USING (year, month) WHERE NOT m.ok
UNION ALL SELECT 'order', o.year, o.month, o.day, o.order_id, o.nb, o.na, o.ok FROM orders o JOIN days d USING (year, month, day) WHERE NOT d.ok
