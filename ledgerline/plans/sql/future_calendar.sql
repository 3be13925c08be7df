SELECT order_date AS ds, false AS is_future FROM kpi
UNION ALL
SELECT CAST(unnest(generate_series(max(order_date) + 1, max(order_date) + 90, INTERVAL 1 DAY)) AS DATE), true FROM kpi HAVING count(*) > 0
