SELECT order_id, count(*) AS copies, count(DISTINCT archive_batch_id) AS distinct_batches FROM order_archive GROUP BY order_id HAVING count(*) > 1
