SELECT region, CAST(coalesce(sum(sales), 0) AS DECIMAL(28,4)) AS sales FROM typed WHERE region IS NOT NULL GROUP BY region
