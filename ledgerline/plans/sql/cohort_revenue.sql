WITH per AS (
    SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month, sum(sales) AS revenue
    FROM fact WHERE customer_id IS NOT NULL GROUP BY 1, 2
),
tagged AS (SELECT *, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month FROM per)
SELECT cohort_month, order_month, CAST(count(*) AS BIGINT) AS customers, CAST(sum(revenue) AS DECIMAL(28,4)) AS revenue,
    CAST(sum(revenue) AS DOUBLE) / count(*) AS revenue_per_customer
FROM tagged GROUP BY cohort_month, order_month
