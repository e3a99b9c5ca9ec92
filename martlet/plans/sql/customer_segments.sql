SELECT is_returning_customer, COUNT(*) AS num_customers, AVG(total_purchases) AS avg_purchases
FROM dim_customer GROUP BY 1
