-- Shared stages over the order-line export, for DuckDB: parsed fields, the
-- merged clean lines, facts per order and product, daily KPIs, typed rows.
parsed AS (
    SELECT
        row_id,
        CASE WHEN order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A') THEN NULL ELSE order_id END AS order_id,
        CASE WHEN regexp_full_match(trim(order_date), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(trim(order_date), '%d/%m/%Y') AS DATE) END AS order_date,
        CASE WHEN regexp_full_match(trim(ship_date), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(trim(ship_date), '%d/%m/%Y') AS DATE) END AS ship_date,
        CASE WHEN ship_mode IS NULL OR ship_mode IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A') THEN NULL ELSE ship_mode END AS ship_mode,
        CASE WHEN customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A') THEN NULL ELSE customer_id END AS customer_id,
        CASE WHEN customer_name IS NULL OR customer_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A') THEN NULL ELSE customer_name END AS customer_name,
        CASE WHEN segment IS NULL OR segment IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A') THEN NULL ELSE segment END AS segment,
        CASE WHEN country IS NULL OR country IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A') THEN NULL ELSE country END AS country,
        CASE WHEN city IS NULL OR city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A') THEN NULL ELSE city END AS city,
        CASE WHEN state IS NULL OR state IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A') THEN NULL ELSE state END AS state,
        CASE WHEN postal_code IS NULL OR postal_code IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A') THEN NULL ELSE postal_code END AS postal_text,
        CASE WHEN region IS NULL OR region IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A') THEN NULL ELSE region END AS region,
        CASE WHEN product_id IS NULL OR product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A') THEN NULL ELSE product_id END AS product_id,
        CASE WHEN category IS NULL OR category IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A') THEN NULL ELSE category END AS category,
        CASE WHEN sub_category IS NULL OR sub_category IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A') THEN NULL ELSE sub_category END AS sub_category,
        CASE WHEN product_name IS NULL OR product_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A') THEN NULL ELSE product_name END AS product_name,
        CASE WHEN regexp_full_match(trim(sales), '[+-]?(\d+\.?\d*|\.\d+)') THEN CAST(trim(sales) AS DECIMAL(18,4)) END AS sales
    FROM order_lines
),
typed AS (
    SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment,
        country, city, state,
        CASE WHEN regexp_full_match(trim(postal_text), '[+-]?\d+(\.0*)?') THEN CAST(regexp_extract(trim(postal_text), '^([+-]?\d+)', 1) AS BIGINT) END AS postal_code,
        region, product_id, category, sub_category, product_name, sales
    FROM parsed
),
kept AS (
    SELECT * FROM parsed
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL
      AND ship_date IS NOT NULL AND customer_id IS NOT NULL AND sales IS NOT NULL
),
merged AS (
    SELECT order_id, product_id,
        arg_min(order_date, row_id) FILTER (WHERE order_date IS NOT NULL) AS order_date,
        arg_min(ship_date, row_id) FILTER (WHERE ship_date IS NOT NULL) AS ship_date,
        arg_min(ship_mode, row_id) FILTER (WHERE ship_mode IS NOT NULL) AS ship_mode,
        arg_min(customer_id, row_id) FILTER (WHERE customer_id IS NOT NULL) AS customer_id,
        arg_min(customer_name, row_id) FILTER (WHERE customer_name IS NOT NULL) AS customer_name,
        arg_min(segment, row_id) FILTER (WHERE segment IS NOT NULL) AS segment,
        arg_min(country, row_id) FILTER (WHERE country IS NOT NULL) AS country,
        arg_min(city, row_id) FILTER (WHERE city IS NOT NULL) AS city,
        arg_min(state, row_id) FILTER (WHERE state IS NOT NULL) AS state,
        arg_min(postal_text, row_id) FILTER (WHERE postal_text IS NOT NULL) AS postal_text,
        arg_min(region, row_id) FILTER (WHERE region IS NOT NULL) AS region,
        arg_min(category, row_id) FILTER (WHERE category IS NOT NULL) AS category,
        arg_min(sub_category, row_id) FILTER (WHERE sub_category IS NOT NULL) AS sub_category,
        arg_min(product_name, row_id) FILTER (WHERE product_name IS NOT NULL) AS product_name,
        CAST(sum(sales) AS DECIMAL(18,4)) AS sales
    FROM kept
    GROUP BY order_id, product_id
),
raw_sales AS (
    SELECT order_id, product_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment,
        country, city, state,
        CASE WHEN regexp_full_match(trim(postal_text), '[+-]?\d+(\.0*)?') THEN CAST(regexp_extract(trim(postal_text), '^([+-]?\d+)', 1) AS BIGINT) END AS postal_code,
        region, category, sub_category, product_name, sales
    FROM merged
),
fact AS (
    SELECT order_id, product_id, min(order_date) AS order_date, min(ship_date) AS ship_date,
        min(ship_mode) AS ship_mode, min(customer_id) AS customer_id,
        CAST(sum(sales) AS DECIMAL(18,4)) AS sales
    FROM raw_sales
    GROUP BY order_id, product_id
),
kpi_base AS (
    SELECT order_date, count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
        CAST(sum(sales) AS DECIMAL(28,4)) AS total_revenue
    FROM fact
    GROUP BY order_date
),
kpi AS (
    SELECT order_date, total_orders, unique_customers, total_revenue,
        CASE WHEN total_orders = 0 THEN CAST(0 AS DECIMAL(38,14)) ELSE CAST(
            CAST((CAST(total_revenue * 10000 AS HUGEINT) * 10000000000 * 2 + total_orders) // (2 * total_orders) // 100000000000000 AS VARCHAR)
            || '.' || lpad(CAST((CAST(total_revenue * 10000 AS HUGEINT) * 10000000000 * 2 + total_orders) // (2 * total_orders) % 100000000000000 AS VARCHAR), 14, '0')
            AS DECIMAL(38,14)) END AS avg_order_value
    FROM kpi_base
),
customer_months AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month
    FROM fact WHERE customer_id IS NOT NULL
),
cohorts AS (
    SELECT cohort_month, order_month, count(*) AS customers,
        count(*) FILTER (WHERE order_month > cohort_month) AS retained_customers
    FROM (SELECT customer_id, order_month, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month
          FROM customer_months)
    GROUP BY cohort_month, order_month
),
stored_forecast AS (
    SELECT DISTINCT ds, yhat, yhat_lower, yhat_upper
    FROM forecast_runs
    WHERE run_id = (SELECT arg_max(run_id, (run_date, run_id)) FROM forecast_runs)
)
