SELECT quantile_cont(CAST(sales AS DOUBLE), 0.99) AS threshold FROM typed
