WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at_utc DESC NULLS LAST, archive_batch_id DESC NULLS LAST, amount DESC NULLS LAST,
                                              customer_id DESC, status DESC, currency DESC, created_at_utc DESC, closed_at_utc DESC, year DESC, month DESC, day DESC) AS rn
                 FROM order_archive) WHERE rn = 1)
SELECT year, month, day, upper(trim(status)) AS status, currency, count(*) AS orders, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount_sum,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM latest GROUP BY year, month, day, upper(trim(status)), currency
