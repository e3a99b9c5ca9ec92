SELECT time_order_received_date AS order_date,
       CAST(ROUND(SUM(CAST(courier_base_fee AS DECIMAL(18, 8))), 2) AS DOUBLE) AS total_courier_costs_in_euros
FROM fct_purchases GROUP BY 1
