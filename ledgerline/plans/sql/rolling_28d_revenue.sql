WITH cal AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day FROM fact),
daily AS (SELECT order_date AS day, sum(sales) AS revenue FROM fact GROUP BY 1)
SELECT c.day, CAST(coalesce(d.revenue, 0) AS DECIMAL(28,4)) AS revenue,
    CAST((SELECT coalesce(sum(sales), 0) FROM fact f WHERE f.order_date BETWEEN c.day - 27 AND c.day) AS DECIMAL(28,4)) AS revenue_28d,
    CAST((SELECT count(DISTINCT customer_id) FROM fact f WHERE f.order_date BETWEEN c.day - 27 AND c.day) AS BIGINT) AS active_customers_28d
FROM cal c LEFT JOIN daily d ON d.day = c.day
