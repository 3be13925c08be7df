SELECT 'order_date' AS column_name, CAST(count(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS invalid FROM parsed
UNION ALL SELECT 'ship_date', CAST(count(*) FILTER (WHERE ship_date IS NULL) AS BIGINT) FROM parsed
