WITH runs AS (SELECT DISTINCT ON (run_id, ds) * FROM forecast_runs)
SELECT run_id,
    CAST(count(*) FILTER (WHERE yhat < yhat_lower OR yhat > yhat_upper) AS BIGINT) AS outside_bounds,
    CAST(count(*) FILTER (WHERE yhat < 0) AS BIGINT) AS negative,
    CAST(count(*) FILTER (WHERE yhat IS NULL OR yhat_lower IS NULL OR yhat_upper IS NULL) AS BIGINT) AS null_values,
    count(*) FILTER (WHERE yhat < yhat_lower OR yhat > yhat_upper) = 0 AND count(*) FILTER (WHERE yhat < 0) = 0
      AND count(*) FILTER (WHERE yhat IS NULL OR yhat_lower IS NULL OR yhat_upper IS NULL) = 0 AS passed
FROM runs GROUP BY run_id
