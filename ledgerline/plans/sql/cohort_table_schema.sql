SELECT * FROM (VALUES (1, 'cohort_month', 'date'), (2, 'order_month', 'date'), (3, 'customers', 'bigint'),
    (4, 'retained_customers', 'bigint')) t(position, column_name, data_type)
