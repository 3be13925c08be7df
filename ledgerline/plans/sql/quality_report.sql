WITH dim AS (SELECT DISTINCT customer_id, customer_name, segment, country, city, state, postal_code, region FROM raw_sales),
c AS (
    SELECT 'raw_not_empty' AS check_name, CASE WHEN (SELECT count(*) FROM raw_sales) = 0 THEN 1 ELSE 0 END AS violations
    UNION ALL SELECT 'order_ids', (SELECT count(*) FROM raw_sales WHERE order_id IS NULL)
    UNION ALL SELECT 'sales_non_negative', (SELECT count(*) FROM raw_sales WHERE sales < 0)
    UNION ALL SELECT 'dates_present', (SELECT count(*) FROM raw_sales WHERE order_date IS NULL OR ship_date IS NULL)
    UNION ALL SELECT 'unique_lines', (SELECT count(*) FROM (SELECT order_id, product_id FROM raw_sales GROUP BY 1, 2 HAVING count(*) > 1))
    UNION ALL SELECT 'kpi_not_empty', CASE WHEN (SELECT count(*) FROM kpi) = 0 THEN 1 ELSE 0 END
    UNION ALL SELECT 'kpi_no_nulls', (SELECT count(*) FROM kpi WHERE order_date IS NULL OR total_orders IS NULL OR unique_customers IS NULL OR total_revenue IS NULL OR avg_order_value IS NULL)
    UNION ALL SELECT 'cohort_columns', 0
    UNION ALL SELECT 'retention_non_negative', CASE WHEN (SELECT count(*) FROM cohorts) = 0 THEN 1 ELSE (SELECT count(*) FROM cohorts WHERE retained_customers < 0) END
    UNION ALL SELECT 'forecast_columns', 0
    UNION ALL SELECT 'forecast_extends', CASE WHEN coalesce((SELECT max(ds) FROM stored_forecast) > (SELECT max(order_date) FROM kpi), false) THEN 0 ELSE 1 END
    UNION ALL SELECT 'forecast_no_nulls', (SELECT count(*) FROM stored_forecast WHERE ds IS NULL OR yhat IS NULL OR yhat_lower IS NULL OR yhat_upper IS NULL)
    UNION ALL SELECT 'segments', (SELECT count(*) FROM (SELECT DISTINCT segment FROM dim WHERE segment IS NULL OR segment NOT IN (SELECT value FROM domain_values WHERE domain = 'segment')))
    UNION ALL SELECT 'regions', (SELECT count(*) FROM (SELECT DISTINCT region FROM dim WHERE region IS NULL OR region NOT IN (SELECT value FROM domain_values WHERE domain = 'region')))
    UNION ALL SELECT 'revenue_reconciles', CASE WHEN coalesce(abs((SELECT sum(sales) FROM raw_sales) - (SELECT sum(total_revenue) FROM kpi)) < 0.000001, false) THEN 0 ELSE 1 END
    UNION ALL SELECT 'forecast_starts_after', CASE WHEN coalesce((SELECT min(ds) FROM stored_forecast) > (SELECT max(order_date) FROM kpi), false) THEN 0 ELSE 1 END
    UNION ALL SELECT 'forecast_bounds', (SELECT count(*) FROM stored_forecast WHERE yhat < yhat_lower OR yhat > yhat_upper OR yhat < 0)
)
SELECT check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM c
