WITH m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(sum(sales) AS DECIMAL(28,4)) AS revenue FROM fact GROUP BY 1)
SELECT a.month, a.revenue, b.revenue AS prev_year_revenue,
    CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL ELSE CAST(a.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) - 1 END AS growth
FROM m a LEFT JOIN m b ON b.month = CAST(a.month - INTERVAL 12 MONTH AS DATE)
