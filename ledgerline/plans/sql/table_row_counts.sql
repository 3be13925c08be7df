SELECT 'raw_sales' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM raw_sales
UNION ALL SELECT 'fact_sales', count(*) FROM fact
UNION ALL SELECT 'kpi_daily', count(*) FROM kpi
UNION ALL SELECT 'forecast_revenue', count(*) FROM stored_forecast
UNION ALL SELECT 'cohort_analysis', count(*) FROM cohorts
