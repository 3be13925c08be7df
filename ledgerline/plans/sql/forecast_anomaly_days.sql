WITH runs AS (SELECT DISTINCT ON (run_id, ds) * FROM forecast_runs),
gov AS (SELECT ds, arg_max(run_id, (run_date, run_id)) AS run_id FROM runs
        WHERE yhat_lower IS NOT NULL AND yhat_upper IS NOT NULL AND run_date <= ds GROUP BY ds),
j AS (SELECT k.order_date AS ds, g.run_id, k.total_revenue AS actual_revenue, r.yhat, r.yhat_lower, r.yhat_upper
      FROM kpi k JOIN gov g ON g.ds = k.order_date JOIN runs r ON r.run_id = g.run_id AND r.ds = g.ds)
SELECT ds, run_id, actual_revenue, yhat, yhat_lower, yhat_upper,
    CASE WHEN CAST(actual_revenue AS DOUBLE) < yhat_lower THEN 'below' ELSE 'above' END AS direction
FROM j WHERE CAST(actual_revenue AS DOUBLE) < yhat_lower OR CAST(actual_revenue AS DOUBLE) > yhat_upper
