SELECT order_id, status, amount, closed_at_utc, year, month, day FROM order_archive
WHERE customer_id = 'CUST-0000000000' AND year = '2025' AND month BETWEEN '01' AND '06'
