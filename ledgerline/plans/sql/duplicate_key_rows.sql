WITH keyed AS (SELECT *, CASE WHEN order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A') THEN NULL ELSE order_id END AS k1,
    CASE WHEN product_id IS NULL OR product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A') THEN NULL ELSE product_id END AS k2 FROM order_lines),
dups AS (SELECT * EXCLUDE (k1, k2, n) FROM (SELECT *, count(*) OVER (PARTITION BY k1, k2) AS n FROM keyed) WHERE n > 1)
SELECT * FROM dups
