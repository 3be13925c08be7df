SELECT category, CAST(rank AS INTEGER) AS rank, product_id, revenue FROM (
    SELECT category, product_id, revenue,
        row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id ASC) AS rank
    FROM (SELECT category, product_id, CAST(sum(sales) AS DECIMAL(28,4)) AS revenue
          FROM raw_sales WHERE category IS NOT NULL GROUP BY category, product_id))
WHERE rank <= 5
