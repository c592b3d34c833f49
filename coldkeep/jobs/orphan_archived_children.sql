WITH lines AS (SELECT DISTINCT order_item_id, order_id, year, month, day FROM order_line_archive)
SELECT l.order_item_id, l.order_id, l.year, l.month, l.day,
       CASE WHEN l.order_id IN (SELECT order_id FROM order_archive) THEN 'wrong_day' ELSE 'no_parent' END AS reason
FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM order_archive a WHERE a.order_id = l.order_id AND a.year = l.year AND a.month = l.month AND a.day = l.day)
