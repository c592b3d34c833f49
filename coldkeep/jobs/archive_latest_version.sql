WITH arc_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at_utc DESC NULLS LAST, archive_batch_id DESC NULLS LAST, amount DESC NULLS LAST,
                                 customer_id DESC, status DESC, currency DESC, created_at_utc DESC, closed_at_utc DESC, year DESC, month DESC, day DESC) AS rn
    FROM order_archive) WHERE rn = 1
) SELECT * EXCLUDE (rn) FROM arc_latest
