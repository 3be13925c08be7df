SELECT CAST(isodow(order_date) AS INTEGER) AS weekday, CAST(count(*) AS BIGINT) AS days,
    CAST(sum(total_revenue) AS DECIMAL(38,4)) AS revenue, CAST(sum(total_revenue) AS DOUBLE) / count(*) AS avg_daily_revenue
FROM kpi GROUP BY 1
