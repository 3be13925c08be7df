SELECT * FROM raw_sales
