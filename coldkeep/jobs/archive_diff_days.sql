WITH sides AS (SELECT *, 1 AS b, 0 AS a FROM order_archive UNION ALL SELECT *, 0 AS b, 1 AS a FROM order_archive_rewrite),
exact AS (
  SELECT year, month, day, order_id, sum(b) AS b, sum(a) AS a, sum(greatest(b - a, 0)) AS gone, sum(greatest(a - b, 0)) AS fresh
  FROM (SELECT * EXCLUDE (b, a), sum(b) AS b, sum(a) AS a FROM sides GROUP BY ALL) GROUP BY ALL)
SELECT year, month, day, sum(b)::BIGINT AS rows_before, sum(a)::BIGINT AS rows_after, sum(fresh - least(gone, fresh))::BIGINT AS added,
  sum(gone - least(gone, fresh))::BIGINT AS removed, sum(least(gone, fresh))::BIGINT AS changed
FROM exact GROUP BY ALL
