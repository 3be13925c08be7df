SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(coalesce(sum(sales), 0) AS DECIMAL(28,4)) AS sales FROM typed WHERE order_date IS NOT NULL GROUP BY 1
