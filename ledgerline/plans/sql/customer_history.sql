WITH lines AS (
    SELECT customer_id, order_date, order_id, product_id,
        last_value(customer_name IGNORE NULLS) OVER w AS customer_name, last_value(segment IGNORE NULLS) OVER w AS segment,
        last_value(country IGNORE NULLS) OVER w AS country, last_value(city IGNORE NULLS) OVER w AS city,
        last_value(state IGNORE NULLS) OVER w AS state, last_value(postal_code IGNORE NULLS) OVER w AS postal_code,
        last_value(region IGNORE NULLS) OVER w AS region
    FROM raw_sales
    WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id, product_id ROWS UNBOUNDED PRECEDING)),
days AS (
    SELECT * FROM lines
    QUALIFY row_number() OVER (PARTITION BY customer_id, order_date ORDER BY order_id DESC, product_id DESC) = 1),
marked AS (
    SELECT *, row(customer_name, segment, country, city, state, postal_code, region) AS now,
        lag(row(customer_name, segment, country, city, state, postal_code, region)) OVER (PARTITION BY customer_id ORDER BY order_date) AS before
    FROM days),
starts AS (SELECT * FROM marked WHERE before IS NULL OR now IS DISTINCT FROM before)
SELECT customer_id, order_date AS valid_from,
    CAST(lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) - INTERVAL 1 DAY AS DATE) AS valid_to,
    customer_name, segment, country, city, state, postal_code, region
FROM starts
