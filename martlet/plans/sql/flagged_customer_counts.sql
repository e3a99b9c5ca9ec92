SELECT COUNT(DISTINCT CASE WHEN is_returning_customer THEN customer_key END) AS returning_customers,
       COUNT(DISTINCT CASE WHEN is_promo_order THEN customer_key END) AS customers_with_promo_orders
FROM fct_purchases
