WITH runs AS (SELECT DISTINCT ON (run_id, ds) * FROM forecast_runs),
scored AS (SELECT r.*, CAST(k.total_revenue AS DOUBLE) AS actual FROM runs r JOIN kpi k ON k.order_date = r.ds WHERE r.yhat IS NOT NULL)
SELECT run_id, CAST(count(*) AS BIGINT) AS days, avg(abs(actual - yhat)) AS mae, avg(yhat - actual) AS bias,
    avg(CASE WHEN actual > 0 THEN abs(actual - yhat) / actual END) AS mape,
    avg(CASE WHEN yhat_lower <= actual AND actual <= yhat_upper THEN 1.0 ELSE 0.0 END) AS coverage
FROM scored GROUP BY run_id
