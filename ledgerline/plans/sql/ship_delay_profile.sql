SELECT ship_mode, CAST(count(*) AS BIGINT) AS lines,
    avg(CAST(ship_date - order_date AS DOUBLE)) AS avg_delay,
    CAST(min(ship_date - order_date) AS INTEGER) AS min_delay, CAST(max(ship_date - order_date) AS INTEGER) AS max_delay,
    CAST(count(*) FILTER (WHERE ship_date - order_date < 0) AS BIGINT) AS shipped_before_order
FROM fact GROUP BY ship_mode
