SELECT CAST(position AS INTEGER) AS position, column_name, data_type, non_null FROM (
SELECT 1 AS position, 'row_id' AS column_name, 'bigint' AS data_type, CAST(count(*) FILTER (WHERE row_id IS NOT NULL) AS BIGINT) AS non_null FROM order_lines
UNION ALL SELECT 2 AS position, 'order_id' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE NOT (order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A'))) AS BIGINT) AS non_null FROM order_lines
UNION ALL SELECT 3 AS position, 'order_date' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE NOT (order_date IS NULL OR order_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A'))) AS BIGINT) AS non_null FROM order_lines
UNION ALL SELECT 4 AS position, 'ship_date' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE NOT (ship_date IS NULL OR ship_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A'))) AS BIGINT) AS non_null FROM order_lines
UNION ALL SELECT 5 AS position, 'ship_mode' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE NOT (ship_mode IS NULL OR ship_mode IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A'))) AS BIGINT) AS non_null FROM order_lines
UNION ALL SELECT 6 AS position, 'customer_id' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE NOT (customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A'))) AS BIGINT) AS non_null FROM order_lines
UNION ALL SELECT 7 AS position, 'customer_name' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE NOT (customer_name IS NULL OR customer_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A'))) AS BIGINT) AS non_null FROM order_lines
UNION ALL SELECT 8 AS position, 'segment' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE NOT (segment IS NULL OR segment IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A'))) AS BIGINT) AS non_null FROM order_lines
UNION ALL SELECT 9 AS position, 'country' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE NOT (country IS NULL OR country IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A'))) AS BIGINT) AS non_null FROM order_lines
UNION ALL SELECT 10 AS position, 'city' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE NOT (city IS NULL OR city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A'))) AS BIGINT) AS non_null FROM order_lines
UNION ALL SELECT 11 AS position, 'state' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE NOT (state IS NULL OR state IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A'))) AS BIGINT) AS non_null FROM order_lines
UNION ALL SELECT 12 AS position, 'postal_code' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE NOT (postal_code IS NULL OR postal_code IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A'))) AS BIGINT) AS non_null FROM order_lines
UNION ALL SELECT 13 AS position, 'region' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE NOT (region IS NULL OR region IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A'))) AS BIGINT) AS non_null FROM order_lines
UNION ALL SELECT 14 AS position, 'product_id' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE NOT (product_id IS NULL OR product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A'))) AS BIGINT) AS non_null FROM order_lines
UNION ALL SELECT 15 AS position, 'category' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE NOT (category IS NULL OR category IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A'))) AS BIGINT) AS non_null FROM order_lines
UNION ALL SELECT 16 AS position, 'sub_category' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE NOT (sub_category IS NULL OR sub_category IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A'))) AS BIGINT) AS non_null FROM order_lines
UNION ALL SELECT 17 AS position, 'product_name' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE NOT (product_name IS NULL OR product_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A'))) AS BIGINT) AS non_null FROM order_lines
UNION ALL SELECT 18 AS position, 'sales' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE NOT (sales IS NULL OR sales IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A'))) AS BIGINT) AS non_null FROM order_lines)
