SELECT category, CAST(coalesce(sum(sales), 0) AS DECIMAL(28,4)) AS sales FROM typed WHERE category IS NOT NULL GROUP BY category
