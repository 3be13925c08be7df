SELECT CAST(count(*) FILTER (WHERE sales < 0) AS BIGINT) AS negatives FROM typed
