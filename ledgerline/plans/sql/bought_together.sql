WITH n AS (SELECT product_id, count(*) AS orders FROM raw_sales GROUP BY product_id),
pairs AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS orders_together
          FROM raw_sales a JOIN raw_sales b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, other_product_id) AS position FROM pairs)
SELECT product_id, CAST(position AS INTEGER) AS position, other_product_id, orders_together, orders_together / n.orders AS share,
    orders_together / n.orders / (o.orders / (SELECT count(DISTINCT order_id) FROM raw_sales)) AS lift
FROM ranked JOIN n USING (product_id) JOIN n o ON o.product_id = other_product_id WHERE position <= 5
