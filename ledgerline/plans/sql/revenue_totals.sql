SELECT 'raw_sales' AS source, CAST(sum(sales) AS DECIMAL(38,4)) AS total FROM raw_sales
UNION ALL SELECT 'fact_sales', CAST(sum(sales) AS DECIMAL(38,4)) FROM fact
UNION ALL SELECT 'kpi_daily', CAST(sum(total_revenue) AS DECIMAL(38,4)) FROM kpi
