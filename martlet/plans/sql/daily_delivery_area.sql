SELECT time_order_received_date AS order_date, COUNT(*) AS orders,
       AVG(delivery_distance_meters) AS avg_delivery_distance_m,
       MAX(delivery_distance_meters) AS max_delivery_distance_m
FROM fct_purchases GROUP BY 1
