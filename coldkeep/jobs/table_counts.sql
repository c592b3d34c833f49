SELECT 'shoppers' AS table_name, count(*) AS rows FROM shoppers
UNION ALL SELECT 'purchase_orders', count(*) FROM purchase_orders
UNION ALL SELECT 'order_lines', count(*) FROM order_lines
UNION ALL SELECT 'order_archive', count(*) FROM order_archive
UNION ALL SELECT 'order_line_archive', count(*) FROM order_line_archive
