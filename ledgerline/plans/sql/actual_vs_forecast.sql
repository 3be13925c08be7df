SELECT ds, max(revenue) AS actual_revenue, max(yhat) AS forecast, max(low) AS yhat_lower, max(high) AS yhat_upper
FROM (
    SELECT order_date AS ds, total_revenue AS revenue, NULL AS yhat, NULL AS low, NULL AS high FROM kpi
    UNION ALL
    SELECT ds, NULL, yhat, yhat_lower, yhat_upper FROM stored_forecast
) GROUP BY ds
