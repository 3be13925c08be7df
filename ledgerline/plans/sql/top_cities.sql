SELECT city, CAST(coalesce(sum(sales), 0) AS DECIMAL(28,4)) AS sales FROM typed WHERE city IS NOT NULL GROUP BY city ORDER BY sales DESC, city LIMIT 10
