SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS lines,
    CAST(sum(sales) AS DECIMAL(28,4)) AS revenue,
    CAST(count(DISTINCT date_trunc('month', order_date)) AS BIGINT) AS active_months
FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id
