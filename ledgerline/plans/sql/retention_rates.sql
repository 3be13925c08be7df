SELECT c.cohort_month, c.order_month,
    CAST((year(c.order_month) - year(c.cohort_month)) * 12 + month(c.order_month) - month(c.cohort_month) AS INTEGER) AS months_since,
    CAST(s.customers AS BIGINT) AS cohort_size, CAST(c.customers AS BIGINT) AS active,
    CAST(c.customers AS DOUBLE) / s.customers AS retention_rate
FROM cohorts c LEFT JOIN cohorts s ON s.cohort_month = c.cohort_month AND s.order_month = s.cohort_month
