SELECT count(*) AS total,
  count(*) FILTER (WHERE upper(trim(status)) = 'CLOSED') AS closed,
  count(*) FILTER (WHERE upper(trim(status)) = 'CANCELLED') AS cancelled,
  count(*) FILTER (WHERE upper(trim(status)) = 'OPEN') AS open,
  count(*) FILTER (WHERE status IS NULL OR upper(trim(status)) NOT IN ('CLOSED', 'CANCELLED', 'OPEN')) AS other
FROM purchase_orders
