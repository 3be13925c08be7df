SELECT 'customer' AS entity, customer_id AS id, CAST(count(*) AS BIGINT) AS variants
FROM (SELECT DISTINCT customer_id, customer_name, segment, country, city, state, postal_code, region FROM raw_sales)
GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'product', product_id, CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT product_id, category, sub_category, product_name FROM raw_sales)
GROUP BY product_id HAVING count(*) > 1
