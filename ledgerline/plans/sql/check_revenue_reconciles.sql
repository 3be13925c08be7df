WITH r AS (SELECT CAST(sum(sales) AS DECIMAL(38,4)) AS raw_total FROM raw_sales),
k AS (SELECT CAST(sum(total_revenue) AS DECIMAL(38,4)) AS kpi_total FROM kpi)
SELECT raw_total, kpi_total, coalesce(abs(raw_total - kpi_total) < 0.000001, false) AS passed FROM r, k
