SELECT CAST((SELECT count(*) FROM order_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS BIGINT) AS duplicates
