SELECT upper(trim(status)) AS status, count(*) AS total_orders, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS total_amount FROM order_archive WHERE year = '2026' AND month = '03' AND day = '15' GROUP BY 1 ORDER BY total_orders DESC, status
