SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers FROM typed WHERE order_date IS NOT NULL GROUP BY 1
