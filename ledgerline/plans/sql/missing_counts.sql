SELECT * FROM (
SELECT 'row_id' AS column_name, CAST(count(*) FILTER (WHERE NOT (row_id IS NOT NULL)) AS BIGINT) AS missing FROM order_lines
UNION ALL SELECT 'order_id' AS column_name, CAST(count(*) FILTER (WHERE NOT (NOT (order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A')))) AS BIGINT) AS missing FROM order_lines
UNION ALL SELECT 'order_date' AS column_name, CAST(count(*) FILTER (WHERE NOT (NOT (order_date IS NULL OR order_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A')))) AS BIGINT) AS missing FROM order_lines
UNION ALL SELECT 'ship_date' AS column_name, CAST(count(*) FILTER (WHERE NOT (NOT (ship_date IS NULL OR ship_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A')))) AS BIGINT) AS missing FROM order_lines
UNION ALL SELECT 'ship_mode' AS column_name, CAST(count(*) FILTER (WHERE NOT (NOT (ship_mode IS NULL OR ship_mode IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A')))) AS BIGINT) AS missing FROM order_lines
UNION ALL SELECT 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE NOT (NOT (customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A')))) AS BIGINT) AS missing FROM order_lines
UNION ALL SELECT 'customer_name' AS column_name, CAST(count(*) FILTER (WHERE NOT (NOT (customer_name IS NULL OR customer_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A')))) AS BIGINT) AS missing FROM order_lines
UNION ALL SELECT 'segment' AS column_name, CAST(count(*) FILTER (WHERE NOT (NOT (segment IS NULL OR segment IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A')))) AS BIGINT) AS missing FROM order_lines
UNION ALL SELECT 'country' AS column_name, CAST(count(*) FILTER (WHERE NOT (NOT (country IS NULL OR country IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A')))) AS BIGINT) AS missing FROM order_lines
UNION ALL SELECT 'city' AS column_name, CAST(count(*) FILTER (WHERE NOT (NOT (city IS NULL OR city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A')))) AS BIGINT) AS missing FROM order_lines
UNION ALL SELECT 'state' AS column_name, CAST(count(*) FILTER (WHERE NOT (NOT (state IS NULL OR state IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A')))) AS BIGINT) AS missing FROM order_lines
UNION ALL SELECT 'postal_code' AS column_name, CAST(count(*) FILTER (WHERE NOT (NOT (postal_code IS NULL OR postal_code IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A')))) AS BIGINT) AS missing FROM order_lines
UNION ALL SELECT 'region' AS column_name, CAST(count(*) FILTER (WHERE NOT (NOT (region IS NULL OR region IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A')))) AS BIGINT) AS missing FROM order_lines
UNION ALL SELECT 'product_id' AS column_name, CAST(count(*) FILTER (WHERE NOT (NOT (product_id IS NULL OR product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A')))) AS BIGINT) AS missing FROM order_lines
UNION ALL SELECT 'category' AS column_name, CAST(count(*) FILTER (WHERE NOT (NOT (category IS NULL OR category IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A')))) AS BIGINT) AS missing FROM order_lines
UNION ALL SELECT 'sub_category' AS column_name, CAST(count(*) FILTER (WHERE NOT (NOT (sub_category IS NULL OR sub_category IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A')))) AS BIGINT) AS missing FROM order_lines
UNION ALL SELECT 'product_name' AS column_name, CAST(count(*) FILTER (WHERE NOT (NOT (product_name IS NULL OR product_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A')))) AS BIGINT) AS missing FROM order_lines
UNION ALL SELECT 'sales' AS column_name, CAST(count(*) FILTER (WHERE NOT (NOT (sales IS NULL OR sales IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A')))) AS BIGINT) AS missing FROM order_lines) WHERE missing > 0
