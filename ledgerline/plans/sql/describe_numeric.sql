SELECT column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean,
    CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT 'row_id' AS column_name, CAST(row_id AS DOUBLE) AS v FROM typed
      UNION ALL SELECT 'postal_code', CAST(postal_code AS DOUBLE) FROM typed
      UNION ALL SELECT 'sales', CAST(sales AS DOUBLE) FROM typed)
GROUP BY column_name
