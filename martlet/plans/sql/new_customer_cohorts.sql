SELECT CAST(date_trunc('month', first_purchase_date) AS TIMESTAMP) AS first_purchase_month, COUNT(*) AS new_customers
FROM dim_customer GROUP BY 1
