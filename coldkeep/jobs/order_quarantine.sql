SELECT order_id, reason FROM (
  SELECT order_id,
    CASE WHEN status IS NULL OR upper(trim(status)) NOT IN ('OPEN', 'CLOSED', 'CANCELLED') THEN 'unknown_status'
         WHEN status <> upper(trim(status)) THEN 'noncanonical_status'
         WHEN upper(trim(status)) IN ('CLOSED', 'CANCELLED') AND closed_at_utc IS NULL THEN 'terminal_without_close'
         WHEN upper(trim(status)) = 'OPEN' AND closed_at_utc IS NOT NULL THEN 'open_with_close'
         WHEN closed_at_utc < created_at_utc THEN 'close_before_create'
         WHEN amount < 0 THEN 'negative_amount' END AS reason
  FROM purchase_orders) WHERE reason IS NOT NULL
