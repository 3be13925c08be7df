SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
    CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
    CAST(sum(sales) AS DECIMAL(28,4)) AS revenue,
    CASE WHEN count(DISTINCT order_id) = 0 THEN 0.0 ELSE CAST(sum(sales) AS DOUBLE) / count(DISTINCT order_id) END AS avg_order_value
FROM fact GROUP BY 1
