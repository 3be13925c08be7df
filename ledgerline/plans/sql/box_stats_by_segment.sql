WITH v AS (SELECT segment, CAST(sales AS DOUBLE) AS v FROM typed WHERE segment IS NOT NULL AND sales IS NOT NULL),
q AS (SELECT segment, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM v GROUP BY segment),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.segment, q1, median, q3, min(v) FILTER (WHERE v >= lo) AS whisker_low, max(v) FILTER (WHERE v <= hi) AS whisker_high,
    CAST(count(*) FILTER (WHERE v < lo OR v > hi) AS BIGINT) AS outliers
FROM v JOIN f ON f.segment = v.segment GROUP BY f.segment, q1, median, q3
