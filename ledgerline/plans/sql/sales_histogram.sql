WITH v AS (SELECT CAST(sales AS DOUBLE) AS v FROM typed WHERE sales IS NOT NULL),
s AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 50 AS w FROM v HAVING count(*) > 0),
b AS (SELECT CASE WHEN s.w = 0 THEN 1 ELSE least(CAST(floor((v.v - s.lo) / s.w) AS BIGINT) + 1, 50) END AS bin FROM v, s),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, s.lo + (g.bin - 1) * s.w AS lower, s.lo + g.bin * s.w AS upper, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM s, (SELECT unnest(range(1, 51)) AS bin) g LEFT JOIN c ON c.bin = g.bin
