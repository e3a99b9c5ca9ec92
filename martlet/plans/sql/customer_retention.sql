SELECT COUNT(DISTINCT customer_key) AS total_customers,
       COUNT(DISTINCT CASE WHEN is_returning_customer THEN customer_key END) AS returning_customers
FROM fct_purchases
