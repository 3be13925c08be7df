WITH s AS (SELECT order_date AS ds, CAST(total_revenue AS DOUBLE) AS y FROM kpi WHERE total_revenue IS NOT NULL),
p AS (SELECT CAST(ds - (SELECT min(ds) FROM s) AS DOUBLE) AS t, y, ds FROM s),
f AS (SELECT count(*) AS n, max(ds) AS last_ds, min(ds) AS d0, regr_sxx(y, t) AS sxx, regr_sxy(y, t) AS sxy, regr_syy(y, t) AS syy,
      avg(t) AS tbar, avg(y) AS ybar FROM p HAVING count(*) > 0),
m AS (SELECT last_ds, d0, CASE WHEN sxx > 0 THEN sxy / sxx ELSE 0 END AS b, n,
      CASE WHEN sxx > 0 THEN syy - sxy * sxy / sxx ELSE syy END AS rss, tbar, ybar FROM f),
m2 AS (SELECT last_ds, d0, b, ybar - b * tbar AS a, sqrt(greatest(rss, 0) / n) AS sigma FROM m),
d AS (SELECT CAST(unnest(generate_series(last_ds + 1, last_ds + 90, INTERVAL 1 DAY)) AS DATE) AS ds, a, b, d0, sigma FROM m2)
SELECT ds, a + b * CAST(ds - d0 AS DOUBLE) AS yhat, a + b * CAST(ds - d0 AS DOUBLE) - 1.2816 * sigma AS yhat_lower,
    a + b * CAST(ds - d0 AS DOUBLE) + 1.2816 * sigma AS yhat_upper FROM d
