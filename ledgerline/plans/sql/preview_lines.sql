SELECT * FROM order_lines ORDER BY row_id LIMIT 5
