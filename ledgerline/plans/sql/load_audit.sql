SELECT CAST(count(*) AS BIGINT) AS rows_read, CAST(18 AS BIGINT) AS columns_read,
    CAST(count(*) - (SELECT count(*) FROM kept) AS BIGINT) AS rows_dropped,
    CAST((SELECT count(*) FROM kept) - (SELECT count(*) FROM raw_sales) AS BIGINT) AS rows_merged,
    CAST((SELECT count(*) FROM raw_sales) AS BIGINT) AS rows_loaded
FROM parsed
