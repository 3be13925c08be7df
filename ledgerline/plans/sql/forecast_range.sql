SELECT run_id, min(run_date) AS run_date, min(ds) AS forecast_start, max(ds) AS forecast_end,
    CAST(count(DISTINCT ds) AS BIGINT) AS days FROM forecast_runs GROUP BY run_id
