SELECT COUNT(*) FILTER (WHERE is_returning_customer) AS returning_customers, COUNT(*) AS total_customers,
       CAST(COUNT(*) FILTER (WHERE is_returning_customer) AS DOUBLE) / NULLIF(COUNT(*), 0) AS returning_customer_rate
FROM dim_customer
