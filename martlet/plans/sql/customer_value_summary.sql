SELECT customer_key, COUNT(*) AS orders,
       CAST(ROUND(SUM(CAST(total_basket_value AS DECIMAL(18, 8))), 2) AS DOUBLE) AS total_spent,
       COUNT(*) FILTER (WHERE is_promo_order) AS promo_orders,
       MIN(time_order_received_date) AS first_order_date, MAX(time_order_received_date) AS last_order_date,
       AVG(total_items_in_basket) AS avg_items_per_order
FROM fct_purchases GROUP BY 1
