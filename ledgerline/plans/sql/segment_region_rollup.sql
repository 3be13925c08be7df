SELECT 'segment_region' AS level, segment, region, CAST(sum(sales) AS DECIMAL(28,4)) AS revenue,
    CAST(count(DISTINCT order_id) AS BIGINT) AS orders FROM raw_sales GROUP BY segment, region
UNION ALL
SELECT 'segment', segment, NULL, CAST(sum(sales) AS DECIMAL(28,4)), CAST(count(DISTINCT order_id) AS BIGINT) FROM raw_sales GROUP BY segment
UNION ALL
SELECT 'total', NULL, NULL, CAST(sum(sales) AS DECIMAL(28,4)), CAST(count(DISTINCT order_id) AS BIGINT) FROM raw_sales
