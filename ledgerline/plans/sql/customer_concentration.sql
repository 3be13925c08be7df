WITH t AS (SELECT sum(sales) AS total FROM fact),
per AS (SELECT customer_id, CAST(sum(sales) AS DECIMAL(28,4)) AS revenue FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id),
r AS (SELECT customer_id, revenue, row_number() OVER (ORDER BY revenue DESC, customer_id) AS rank,
      sum(revenue) OVER (ORDER BY revenue DESC, customer_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM per)
SELECT CAST(rank AS INTEGER) AS rank, customer_id, revenue,
    CASE WHEN total = 0 THEN NULL ELSE CAST(revenue AS DOUBLE) / CAST(total AS DOUBLE) END AS share,
    CASE WHEN total = 0 THEN NULL ELSE CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share
FROM r, t WHERE rank <= 10
